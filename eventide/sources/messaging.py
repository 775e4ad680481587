"""Message-queue sources: values of a topic decoded as UTF-8 text.

Spark reads Kafka with its ``kafka`` package and Pulsar with a third-party
``pulsar`` package; both must be on the classpath.  Decoding is shared and
works on any DataFrame with a binary or string ``value`` column, which is how
the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_values(df: DataFrame, value: str = "value") -> DataFrame:
    """The message values as UTF-8 strings, unchanged otherwise."""
    v = F.col(value)
    return df.select((v.cast("string") if dict(df.dtypes)[value] == "binary" else v).alias("value"))


def kafka_values(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 stream: bool = True) -> DataFrame:
    """String values of a Kafka topic, from the latest (or a given) offset."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", starting).load())
    return decode_values(df)


def pulsar_values(spark: SparkSession, service_url: str, admin_url: str, topic: str,
                  stream: bool = True) -> DataFrame:
    """String values of a Pulsar topic from the earliest position (third-party connector)."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("pulsar").option("service.url", service_url).option("admin.url", admin_url)
          .option("topic", topic).option("startingOffsets", "earliest").load())
    return decode_values(df)
