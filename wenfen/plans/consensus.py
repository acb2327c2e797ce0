"""Labels inferred from many votes, each voter trusted as far as the others agree.

Scoring runs and annotators vote on test articles. Class probabilities of an
article follow from its votes and the voters' reliabilities, and reliabilities
from the probabilities; the two are worked out in turn. An article has a handful
of votes, which stay together in its row, so a round shuffles one partial sum per
task and voter. Voters are joined by name, and Spark broadcasts them while they
are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.scoring import softmax_column
from ..session import run_folder, stored
from .context import Corpus

CLASSES = 10
#: Probabilities closer than this are equal.
TIE = 1e-9


def latest_votes(rows: DataFrame) -> DataFrame:
    """(voter, id, label): each voter's latest label of an id; at one instant a label beats none and the smallest wins."""
    order = [F.col("at").desc(), F.col("label").isNull(), F.col("label")]
    last = rows.withColumn("place", F.row_number().over(Window.partitionBy("voter", "id").orderBy(*order))).filter("place = 1")
    return last.filter(F.col("label").between(1, CLASSES)).select("voter", "id", "label")


def probabilities(votes: Column) -> Column:
    """Class probabilities of one row from its votes, structs of label and reliability r."""

    def weight(c: Column) -> Column:
        return F.aggregate(votes, F.lit(0.0), lambda s, v: s + F.when(v["label"] == c, F.log(v["r"])).otherwise(F.log((1 - v["r"]) / (CLASSES - 1))))

    return softmax_column(F.transform(F.sequence(F.lit(1), F.lit(CLASSES)), weight))


def agree(votes: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """From votes (voter, id, label): (id, votes, p array<double>) and the voters (voter, reliability, votes).

    At first p holds each class's share of an id's votes. A round sets a voter's
    reliability to (1 + sum of p over its votes) / (2 + number of its votes), then
    p in proportion to the product, over the id's votes, of the reliability where
    the vote names the class and of an equal share of the rest where it does not.
    """
    held = stored(votes.groupBy("id").agg(F.collect_list(F.struct("voter", "label")).alias("votes")), "votes")
    share = F.transform(
        F.sequence(F.lit(1), F.lit(CLASSES)), lambda c: F.size(F.filter("votes", lambda v: v["label"] == c)) / F.size("votes")
    )
    now = held.withColumn("p", share)
    voters = None
    for _ in range(rounds):
        each = now.select("p", F.inline("votes"))
        voters = each.groupBy("voter").agg(((1 + F.sum(F.get("p", F.col("label") - 1))) / (2 + F.count(F.lit(1)))).alias("r"), F.count(F.lit(1)).alias("n"))
        voters = stored(voters, "voters")
        trusted = held.select("id", F.inline("votes")).join(voters.select("voter", "r"), "voter")
        trusted = trusted.groupBy("id").agg(F.collect_list(F.struct("voter", "label")).alias("votes"), F.collect_list(F.struct("label", "r")).alias("trusted"))
        now = stored(trusted.select("id", "votes", probabilities(F.col("trusted")).alias("p")), "votes")
    return now, voters.select("voter", F.col("r").alias("reliability"), F.col("n").alias("votes"))


def infer_labels_from_votes(spark: SparkSession, folder: str) -> DataFrame:
    """(id, label, prob, votes): the most probable topic of every test article that a run or an annotator has labelled."""
    c = Corpus(spark, folder)
    runs = c.tables.prior_predictions.select(F.concat(F.lit("run "), "run").alias("voter"), "id", "label", F.col("scored_at").alias("at"))
    people = c.tables.label_updates.select(
        F.coalesce(F.concat(F.lit("annotator "), "annotator"), F.lit("unknown annotator")).alias("voter"), "id", "label", F.col("updated_at").alias("at")
    )
    votes = latest_votes(runs.unionByName(people).join(c.tables.news_test.select("id").distinct(), "id", "left_semi"))
    found, voters = agree(votes)
    voters.write.parquet(f"{run_folder(spark, 'votes')}/voters")
    best = F.array_max("p")
    label = F.array_position(F.transform("p", lambda x: x >= best - TIE), True).cast("int")
    return found.select("id", label.alias("label"), F.get("p", label - 1).alias("prob"), F.size("votes").cast("long").alias("votes"))
