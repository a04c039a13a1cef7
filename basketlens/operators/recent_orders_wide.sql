-- uses: history_views slot_pivot
SELECT * FROM slot_wide
