"""Declared schemas and keys of the eleven job-market tables.

The schemas describe the tables as a scraping feed delivers them: postings keep
almost every field as text, and ``company_id`` arrives as an integral double in
every table. Cleaning and ingestion turn ``company_id`` into ``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type"`` text."""
    kinds = {
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Column order of the postings table as delivered (31 columns).
POSTING_COLUMNS = [
    "job_id", "company_name", "title", "description", "max_salary", "pay_period",
    "location", "company_id", "views", "med_salary", "min_salary",
    "formatted_work_type", "applies", "original_listed_time", "remote_allowed",
    "job_posting_url", "application_url", "application_type", "expiry",
    "closed_time", "formatted_experience_level", "skills_desc", "listed_time",
    "posting_domain", "sponsored", "work_type", "currency", "compensation_type",
    "normalized_salary", "zip_code", "fips",
]

RAW_SCHEMAS: dict[str, StructType] = {
    "postings": _struct(
        ", ".join(
            f"{c} {'bigint' if c == 'job_id' else 'double' if c == 'company_id' else 'string'}"
            for c in POSTING_COLUMNS
        )
    ),
    "salaries": _struct(
        "salary_id bigint, job_id bigint, max_salary double, med_salary double, "
        "min_salary double, pay_period string, currency string, compensation_type string"
    ),
    "skills": _struct("skill_abr string, skill_name string"),
    "job_skills": _struct("job_id bigint, skill_abr string"),
    "industries": _struct("industry_id bigint, industry_name string"),
    "job_industries": _struct("job_id bigint, industry_id bigint"),
    "benefits": _struct("job_id bigint, inferred int, type string"),
    "companies": _struct(
        "company_id double, name string, description string, company_size string, "
        "state string, country string, city string, zip_code string, address string, url string"
    ),
    "company_industries": _struct("company_id double, industry string"),
    "company_specialities": _struct("company_id double, speciality string"),
    "employee_counts": _struct(
        "company_id double, employee_count int, follower_count int, time_recorded bigint"
    ),
}

TABLE_NAMES: list[str] = list(RAW_SCHEMAS)

# Declared key of every table, in declaration order.
DECLARED_KEYS: dict[str, list[str]] = {
    "postings": ["job_id"],
    "salaries": ["salary_id"],
    "skills": ["skill_abr"],
    "industries": ["industry_id"],
    "job_skills": ["job_id", "skill_abr"],
    "job_industries": ["job_id", "industry_id"],
    "benefits": ["job_id", "type"],
    "companies": ["company_id"],
    "company_industries": ["company_id", "industry"],
    "company_specialities": ["company_id", "speciality"],
    "employee_counts": ["company_id", "time_recorded"],
}

# Columns that must be present for a row to be loaded into a typed table.
# Columns that name a row of another table: (table, column, parent table).
REFERENCES: list[tuple[str, str, str]] = [
    ("salaries", "job_id", "postings"),
    ("job_skills", "job_id", "postings"),
    ("job_industries", "job_id", "postings"),
    ("benefits", "job_id", "postings"),
    ("job_skills", "skill_abr", "skills"),
    ("job_industries", "industry_id", "industries"),
    ("postings", "company_id", "companies"),
    ("company_industries", "company_id", "companies"),
    ("company_specialities", "company_id", "companies"),
    ("employee_counts", "company_id", "companies"),
]

# A NULL company_id is allowed in postings, which may lack a company.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "postings": ["job_id"],
    "salaries": ["job_id", "salary_id"],
    "skills": ["skill_abr"],
    "job_skills": ["job_id"],
    "industries": ["industry_id"],
    "job_industries": ["job_id"],
    "benefits": ["job_id"],
    "companies": ["company_id"],
    "company_industries": ["company_id"],
    "company_specialities": ["company_id"],
    "employee_counts": ["company_id"],
}

# The column each table is laid out by for co-located joins.
LAYOUT_KEYS: dict[str, str | None] = {
    "postings": "job_id",
    "salaries": "job_id",
    "job_skills": "job_id",
    "job_industries": "job_id",
    "benefits": "job_id",
    "companies": "company_id",
    "company_industries": "company_id",
    "company_specialities": "company_id",
    "employee_counts": "company_id",
    "skills": None,
    "industries": None,
}


def typed_schema(table: str) -> StructType:
    """Schema of the typed (loaded) table: ``company_id`` becomes bigint."""
    fields = []
    for f in RAW_SCHEMAS[table].fields:
        if f.name == "company_id":
            fields.append(StructField("company_id", LongType(), True))
        else:
            fields.append(f)
    return StructType(fields)
