-- The order rows whose eval_set, trimmed and lower-cased, is 'train'.
SELECT * FROM user_orders WHERE lower(trim(eval_set)) = 'train'
