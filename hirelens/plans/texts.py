"""Searches in the words of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import text_index
from hirelens.plans.cleaning import CLEAN_POSTINGS_STRICT_REFERENCE_SQL, strict_postings
from hirelens.session import output_path
from hirelens.sources.tables import delivery_id, read_tables, stored_once

SEARCH_PHRASES = [
    "registered nurse night shift",
    "data analyst remote",
    "warehouse forklift operator",
    "senior software engineer cloud",
]


def posting_search(spark: SparkSession, data_dir: str, phrases: list[str] = SEARCH_PHRASES, best: int = 10) -> DataFrame:
    """The best matching jobs for each phrase, from a word index written once per delivery."""
    path = output_path(spark, data_dir, "word_index", delivery_id(spark, data_dir, "postings"))
    index = stored_once(spark, f"{path}/words", lambda: text_index.word_index(strict_postings(spark, data_dir)))
    totals = stored_once(spark, f"{path}/totals", lambda: text_index.text_totals(strict_postings(spark, data_dir), index))
    return text_index.search(index, totals, phrases, best)


def untagged_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that a posting's text names but its skill tags lack."""
    t = read_tables(spark, data_dir, "job_skills", "skills")
    return text_index.untagged_skills(strict_postings(spark, data_dir), t["job_skills"], t["skills"])


# Reference SQL (DuckDB dialect), used by the tests.
_SCRUBBED = "lower(trim(regexp_replace(coalesce({}, ''), '[^a-zA-Z0-9]+', ' ', 'g')))"
_TEXTS = f"""jobs AS ({CLEAN_POSTINGS_STRICT_REFERENCE_SQL}),
texts AS (
  SELECT job_id, {_SCRUBBED.format('title')} AS title, {_SCRUBBED.format('description')} AS description FROM jobs
)"""

POSTING_SEARCH_REFERENCE_SQL = f"""
WITH {_TEXTS},
words AS (
  SELECT job_id, list_filter(string_split(title || ' ' || description, ' '), lambda w: w <> '') AS words FROM texts
),
totals AS (SELECT count(*) AS jobs, avg(len(words)) AS mean_length FROM words),
counted AS (
  SELECT job_id, word, count(*) AS times, any_value(length) AS length
  FROM (SELECT job_id, len(words) AS length, unnest(words) AS word FROM words) GROUP BY job_id, word
),
holders AS (SELECT word, count(*) AS holders FROM counted GROUP BY word),
asked AS (
  SELECT phrase, unnest(string_split(phrase, ' ')) AS word
  FROM (VALUES {", ".join(f"('{phrase}')" for phrase in SEARCH_PHRASES)}) AS phrases(phrase)
),
scored AS (
  SELECT phrase, job_id, sum(ln(1 + (jobs - holders + 0.5) / (holders + 0.5)) * 2.2 * times
                             / (times + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
  FROM asked JOIN counted USING (word) JOIN holders USING (word) CROSS JOIN totals GROUP BY phrase, job_id
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, job_id) AS INTEGER) AS search_rank, job_id, score
FROM scored QUALIFY search_rank <= 10
"""

UNTAGGED_SKILLS_REFERENCE_SQL = f"""
WITH {_TEXTS},
names AS (SELECT skill_abr, {_SCRUBBED.format('skill_name')} AS skill_name FROM skills),
mentioned AS (
  SELECT job_id, skill_name,
         len(regexp_extract_all(' ' || replace(title, ' ', '  ') || ' | ' || replace(description, ' ', '  ') || ' ',
                                ' ' || replace(skill_name, ' ', '  ') || ' ')) AS mentions
  FROM texts CROSS JOIN (SELECT DISTINCT skill_name FROM names WHERE skill_name <> '')
)
SELECT job_id, skill_name, CAST(mentions AS BIGINT) AS mentions FROM mentioned
WHERE mentions > 0
  AND (job_id, skill_name) NOT IN (SELECT (job_id, skill_name) FROM job_skills JOIN names USING (skill_abr) WHERE job_id IS NOT NULL)
"""
