"""Words of job texts: a written index that answers searches, and skills that texts name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.parsing import scrub_text


def text_words(text: Column) -> Column:
    """The lower-cased words of scrubbed text; NULL and empty text have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), " "), lambda word: word != "")


def job_words(jobs: DataFrame) -> DataFrame:
    """(job_id, words) of each job's title and description, repeats kept."""
    return jobs.select("job_id", F.concat(text_words(scrub_text("title")), text_words(scrub_text("description"))).alias("words"))


def word_index(jobs: DataFrame) -> DataFrame:
    """One row for each word of each job: how often the job has it, and the job's length.

    The rows are in the order of the words, so a search reads only the parts of the written
    table that can hold its words. A frequent word spreads over several files.
    """
    # An inner explode would first look for empty lists, and find all words a second time for that.
    words = job_words(jobs).select("job_id", F.size("words").alias("length"), F.explode_outer("words").alias("word"))
    counted = words.filter(F.col("word").isNotNull()).groupBy("word", "job_id").agg(F.count("*").alias("times"), F.first("length").alias("length"))
    return counted.repartitionByRange("word", "job_id").sortWithinPartitions("word", "job_id")


def text_totals(jobs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One row: how many jobs there are and their mean length in words.

    With the jobs' written ``index``, lengths come from it and no text is read again.
    """
    if index is not None:
        words = index.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("words"))
        mean = F.try_divide(F.col("words").cast("double"), F.col("jobs")).alias("mean_length")
        return jobs.agg(F.count("*").alias("jobs")).join(F.broadcast(words)).select("jobs", mean)
    return job_words(jobs).agg(F.count("*").alias("jobs"), F.avg(F.size("words")).alias("mean_length"))


def search(index: DataFrame, totals: DataFrame, phrases: list[str], best: int = 10) -> DataFrame:
    """The ``best`` jobs for each phrase by BM25 (k1 = 1.2, b = 0.75), ties by the smaller job id.

    ``index`` and ``totals`` come from :func:`word_index` and :func:`text_totals`. A word that
    a phrase repeats counts once. Jobs without any word of a phrase are not listed for it.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string").distinct()
    asked = asked.select("phrase", F.explode(F.array_distinct(text_words(scrub_text("phrase")))).alias("word"))
    found = index.filter(F.col("word").isin([row["word"] for row in asked.select("word").distinct().collect()]))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    # All three small sides have one row for each word of the phrases, or one in all.
    weights = asked.join(holders, "word").join(F.broadcast(totals))
    rarity = F.log(1 + (F.col("jobs") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length"))
    # Added in a fixed order, so jobs that match equally well have equal scores to the last digit.
    shares = F.array_sort(F.collect_list(rarity * 2.2 * F.col("times") / (F.col("times") + damping)))
    score = F.aggregate(shares, F.lit(0.0), lambda total, share: total + share).alias("score")
    scored = found.join(F.broadcast(weights), "word").groupBy("phrase", "job_id").agg(score)
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "job_id"))
    return scored.withColumn("search_rank", rank).filter(F.col("search_rank") <= best).select("phrase", "search_rank", "job_id", "score")


def untagged_skills(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """(job_id, skill_name, mentions) of skills that a job's text names but its tags lack.

    A skill is named where its words stand in a row, as whole words, in the title or in the
    description. Case and punctuation do not matter; names that are then equal are one skill.
    """
    names = skills.select("skill_abr", text_words(scrub_text("skill_name")).alias("name")).filter(F.size("name") > 0)
    longest = names.agg(F.max(F.size("name"))).first()[0] or 1
    named = names.select("name").distinct().select(F.col("name")[0].alias("first"), F.array_join("name", " ").alias("skill_name"))

    # Each word is put with as many words after it as the longest name has.
    def passages(words: Column) -> Column:
        after = lambda n: [F.get(words, n + step).alias(f"word{step}") for step in range(1, longest)]
        return F.transform(words, lambda word, n: F.struct(word.alias("first"), *after(n)))

    texts = jobs.select("job_id", *[text_words(scrub_text(column)).alias(column) for column in ("title", "description")])
    places = texts.select("job_id", F.explode_outer(F.concat(passages(F.col("title")), passages(F.col("description")))).alias("at")).select("job_id", "at.*")
    # Only places that begin like a name are put together.
    passage = F.concat_ws(" ", "first", *[f"word{step}" for step in range(1, longest)])
    whole = F.startswith(F.concat(passage, F.lit(" ")), F.concat("skill_name", F.lit(" ")))
    mentions = places.join(named, "first").filter(whole).groupBy("job_id", "skill_name").agg(F.count("*").alias("mentions"))
    tagged = job_skills.join(names, "skill_abr").select("job_id", F.array_join("name", " ").alias("skill_name"))
    return mentions.join(tagged, ["job_id", "skill_name"], "left_anti")
