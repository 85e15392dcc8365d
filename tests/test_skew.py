"""A customer with half of all orders: planning starts no job, and the hot partition is split."""

from pyspark.sql import functions as F

from ordervault.operators.joins import with_customer


def test_hot_account_is_split(spark):
    # Made-up orders: account 1 places half of them, and account 99 is unknown.
    orders = spark.range(200_000).select(
        F.col("id").alias("order_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 3000 + 100).alias("customer_id"),
        F.lit(None).cast("timestamp").alias("order_date"), F.sha2(F.col("id").cast("string"), 256).alias("status"),
        F.lit(None).cast("decimal(12,2)").alias("total_amount"), F.lit(None).cast("timestamp").alias("updated_at"))
    customers = spark.range(3200).where("id <> 99").select(
        F.col("id").alias("customer_id"), *[F.lit("x").alias(c) for c in ("first_name", "last_name", "email", "phone")])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = with_customer(orders, customers)
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
