"""Whose messages are answered by people who are much answered themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.relations import answers
from parley.plans.storage import cut_lineage, remove_scratch

#: The part of a score that is passed on to those whom a person answers.
PASSED_ON = 0.85
#: Scores are stored and checked every so many steps.
STEPS = 8
#: Greatest relative error of a score.
TOLERANCE = 0.009
#: Somebody who answered more people than this is dealt out over several tasks.
ANSWERED_PER_PART = 100_000


def influence_rank(messages: DataFrame) -> DataFrame:
    """Per person who gave or got an answer: answers given, answers received, and a score that averages 1.

    A message answers the one right before it in its chat if someone else wrote that. Everyone starts
    with the same amount and passes 85 % of their score on to those whom they answered, in proportion to the answers; what
    people who answered nobody would pass on goes to all alike. Scores are within 1 % of the solution.

    What goes to all alike only scales all scores, so it is left out until the end. Then scores only rise
    from step to step, by amounts that follow one linear rule. If what everyone gained in the last steps is at
    most a share q of what they gained in the steps before, all that is to come is at most q / (1 - q) of it;
    this tells when to stop.

    Tables with a row per person are joined by merging: steps are many, and each broadcast would pass all
    people through the driver again.
    """
    spark = messages.sparkSession
    found = answers(messages).groupBy("sender_user_id", "answered_id").agg(F.count(F.lit(1)).alias("n"))
    pairs, pairs_path = cut_lineage(found, spark, "answers")
    none = F.lit(0).cast("long")
    both = pairs.select(F.col("sender_user_id").alias("id"), F.col("n").alias("given"), none.alias("received"), F.lit(1).alias("answered")).unionAll(
        pairs.select("answered_id", none, "n", F.lit(0)))
    people, people_path = cut_lineage(both.groupBy("id").agg(
        F.sum("given").alias("n_given"), F.sum("received").alias("n_received"),
        F.greatest(F.lit(1), F.ceil(F.sum("answered") / ANSWERED_PER_PART)).cast("int").alias("parts")), spark, "people")
    shares, shares_path = cut_lineage(
        pairs.join(people.select(F.col("id").alias("sender_user_id"), "n_given", "parts").hint("merge"), "sender_user_id").select(
            F.col("sender_user_id").alias("id"), F.pmod(F.xxhash64("answered_id"), "parts").cast("int").alias("part"), "answered_id",
            (PASSED_ON * F.col("n") / F.col("n_given")).alias("share")), spark, "shares")

    start = people.select("id", "parts", F.lit(1.0).alias("score"))
    scores, path = start.withColumn("gain", F.lit(None).cast("double")), None
    while True:
        now = scores.select("id", "parts", "score")
        for _ in range(STEPS):
            dealt = now.select("id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "score")
            passed = shares.join(dealt.hint("merge"), ["id", "part"]).select(F.col("answered_id").alias("id"), F.lit(1).alias("parts"), F.col("score") * F.col("share"))
            now = start.unionAll(passed).groupBy("id").agg(F.max("parts").alias("parts"), F.sum("score").alias("score"))
        risen = now.join(scores.select("id", F.col("score").alias("before"), F.col("gain").alias("gain_before")).hint("merge"), "id").select(
            "id", "parts", "score", F.greatest(F.lit(0.0), F.col("score") - F.col("before")).alias("gain"), "gain_before")
        previous = path
        scores, path = cut_lineage(risen, spark, "scores")
        if previous:
            remove_scratch(spark, previous)
        if _error(scores) <= TOLERANCE:
            break
    average = scores.agg(F.avg("score")).first()[0]
    ranked, _ = cut_lineage(people.join(scores.select("id", "score").hint("merge"), "id").select(
        F.col("id").alias("sender_user_id"), "n_given", "n_received", (F.col("score") / F.lit(average)).alias("score")), spark, "influence")
    for used in (pairs_path, people_path, shares_path, path):
        remove_scratch(spark, used)
    return ranked


def _error(scores: DataFrame) -> float:
    """A bound on what any score still lacks, relative to it."""
    # Smaller gains come from rounding. The first steps have none before them to compare with.
    shrunk = F.when(F.col("gain_before").isNotNull() & (F.col("gain") > 1e-9 * F.col("score")), F.col("gain") / F.greatest("gain_before", F.lit(1e-12)))
    top = scores.agg(F.max(shrunk).alias("share"), F.max(F.col("gain") / F.col("score")).alias("gain"), F.sum("gain").alias("total")).first()
    if not top.total:
        return 0.0
    # All gains together shrink by this much at least, whatever single ones do; no score is below 1.
    together = PASSED_ON ** STEPS
    bound = top.total * together / (1 - together)
    return bound if top.share is None or top.share >= 1 else min(bound, top.gain * top.share / (1 - top.share))
