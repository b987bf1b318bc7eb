"""Products stored under several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.ordered import stored
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_products


def duplicate_products(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Products with the same name as another or one that a single typing error turns into it, by group.

    Names are compared in lower case with single blanks. Their numbers have to agree, since 'size 8' and
    'size 9' are different products. Rather than comparing names with each other, each name is written
    once without each of its characters: two names with one character replaced agree in such a form at the
    same position, and a name with one character too many has a form that is the other name.
    """
    blanks = F.regexp_replace(F.lower("product_name"), r"[ \t\r\n]+", " ")
    products = read_products(spark, tables).withColumn("name", F.trim(blanks)).where("name <> ''")
    numbers = F.concat_ws(" ", F.regexp_extract_all("name", F.lit("([0-9]+)"), F.lit(1)))
    names = stored(products.groupBy("name").agg(F.min("product_id").alias("node")).withColumn("numbers", numbers), "product_names")

    positions = names.select("node", "numbers", "name", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("position"))
    shorter = F.concat(F.expr("substring(name, 1, position - 1)"), F.expr("substring(name, position + 1)"))
    forms = positions.select("node", "numbers", "position", shorter.alias("form"))
    alike = Window.partitionBy("form", "position", "numbers")
    replaced = forms.withColumn("other", F.min("node").over(alike)).where("node <> other").select("node", "other")
    added = forms.join(names.select(F.col("name").alias("form"), "numbers", F.col("node").alias("other")), ["form", "numbers"]).select("node", "other")
    groups = connected_components(replaced.unionByName(added))

    grouped = products.join(names.select("name", "node"), "name").join(groups, "node", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("component", "node"))
    several = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return grouped.join(several, "group_id", "left_semi").select("product_id", "product_name", "group_id")
