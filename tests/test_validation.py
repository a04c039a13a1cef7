from basketlens import schemas
from basketlens.operators.validation import RULES, quarantine, rule_counts


def test_each_rule_counts_its_rows(spark):
    # Made-up delivery with one planted fault per rule.
    orders = [
        (1, 10, "prior", 1, 0, 0, None),
        (2, 10, "prior", 2, 0, 0, 5.0),
        (2, 10, "prior", 2, 0, 0, 5.0),  # duplicate_order_row
        (3, 10, "train", 3, 0, 0, float("nan")),  # missing_gap
        (4, 20, "Prior ", 1, 0, 0, None),  # bad_eval_set
        (5, 20, "prior", 3, 0, 0, 2.0),  # order_number_hole for user 20
        (6, 20, "test", 4, 0, 0, 1.0),
        (6, 20, "prior", 4, 0, 0, 1.0),  # conflicting_order_id
        (7, 30, "prior", 1, 0, 0, None),  # empty_prior_order
        (8, 30, "train", 2, 0, 0, 3.0),
    ]
    prior = [
        (1, 100, 1, 0), (2, 100, 1, 0), (4, 100, 1, 0), (5, 100, 1, 0), (6, 100, 1, 0),
        (2, 100, 2, 0),  # repeated_line
        (99, 100, 1, 0),  # orphan_line
        (1, 555, 2, 0),  # unknown_product
        (8, 100, 1, 0),  # misfiled_line (a train order in the prior table)
    ]
    train = [(3, 100, 1, 1), (8, 100, 1, 1)]
    products = [(100, "milk", 1, 1)]
    q = quarantine(
        spark.createDataFrame(orders, schemas.ORDERS),
        spark.createDataFrame(prior, schemas.LINES),
        spark.createDataFrame(train, schemas.LINES),
        spark.createDataFrame(products, schemas.PRODUCTS),
    )
    counts = {r.rule: r.n_rows for r in rule_counts(q).collect()}
    assert list(sorted(counts)) == sorted(RULES)
    assert counts == {
        "duplicate_order_row": 1,
        "conflicting_order_id": 1,
        "bad_eval_set": 1,
        "order_number_hole": 1,
        "missing_gap": 1,
        "orphan_line": 1,
        "unknown_product": 1,
        "repeated_line": 1,
        "empty_prior_order": 1,
        "misfiled_line": 1,
    }
    stored = {rule: [r for r in q.collect() if r.rule == rule] for rule in RULES}
    orphan = stored["orphan_line"][0]
    assert (orphan.source, orphan.order_id, orphan.product_id, orphan.add_to_cart_order) == ("order_products__prior", 99, 100, 1)
    assert {r.eval_set for r in stored["conflicting_order_id"]} == {"prior", "test"}
    assert [r.add_to_cart_order for r in stored["repeated_line"]] == [2]
    assert len(stored["order_number_hole"]) == 4 and {r.user_id for r in stored["order_number_hole"]} == {20}
