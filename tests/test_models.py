"""Models: the keyed split, recovered weights and classifier laws."""

from pyspark.sql import functions as F
from shelfwise.models.weights import fit_linear, normalised_weights
from shelfwise.plans.tables import featured, model_inputs


def test_weights_recovered(spark):
    # Made-up full-rank inputs whose target is the weighted score itself.
    rows = [(float(i), float((i * 7) % 11), float((i * i) % 13), 0.0) for i in range(40)]
    df = spark.createDataFrame(rows, "positive_ratings double, average_playtime double, owners_numeric double, s double")
    df = df.withColumn("success_metric", F.col("positive_ratings") * 0.5 + F.col("average_playtime") * 0.3 + F.col("owners_numeric") * 0.2)
    w = normalised_weights(fit_linear(df).coefficients.toArray())
    assert [round(x, 4) for x in w] == [0.5, 0.3, 0.2]
    assert normalised_weights([1.0, -1.0]) == [None, None]


def sf001():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_model_inputs_are_the_featured_rows(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        rows = model_inputs(spark, tables)
        expected = featured(spark, tables).select(*rows.columns)
        assert rows.count() == expected.count() > 0
        assert rows.exceptAll(expected).count() == 0


def test_models_shuffle_only_the_columns_they_read(spark, small_dir):
    node = model_inputs(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().apply(0)
    shuffled = {node.output().apply(i).name() for i in range(node.output().size())}
    assert {"_digest", "genres", "price"} < shuffled
    assert not {"categories", "user_tags", "publisher", "developer", "owners"} & shuffled
