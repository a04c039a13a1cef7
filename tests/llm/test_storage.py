"""How the corpus operators keep tables between their steps."""

from basketlens.llm.storage import numbered, numbered_once, only_rows


def test_joins_on_the_row_number_leave_texts_in_place(spark, odd_docs):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = numbered_once(odd_docs)
        notes = rows.selectExpr("_row", "length(text) as size")
        joined = rows.join(notes, "_row")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == odd_docs.count() == rows.select("_row").distinct().count()
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("numbered")]
    finally:
        spark.conf.set(setting, before)


def test_choosing_rows_leaves_texts_in_place(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = numbered(spark.range(0, 150_000, 1, 3).selectExpr("id", "concat('text ', id) as text", "id as bits"))
        wanted = "id % 7 = 3 or id between 32760 and 32790"
        kept = only_rows(rows, rows.where(wanted).select("_row"))
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.columns == rows.columns and kept.exceptAll(rows.where(wanted)).count() == 0
        assert kept.count() == rows.where(wanted).count()
        assert only_rows(rows, rows.select("_row").limit(0)).count() == 0
    finally:
        spark.conf.set(setting, before)
