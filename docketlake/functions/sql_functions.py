"""SQL UDF versions of the cleaning functions. Spark inlines them, so they cost no more than built-ins."""

from __future__ import annotations

from pyspark.sql import SparkSession

from docketlake.functions.dates import MONTH_FIRST_PATTERN, YEAR_FIRST_PATTERN
from docketlake.functions.file_names import COUNTY_COURT, UNKNOWN_COURT
from docketlake.functions.text import NA_MARKER

# Maps each signature to its body. Analysts' saved queries depend on these function names.
SQL_FUNCTIONS = {
    "nullif_na(value string) RETURNS string": f"nullif(nullif(value, '{NA_MARKER}'), '')",
    "safe_to_date(value string, layout string) RETURNS date": rf"""
        try_cast(translate(
            CASE upper(layout)
                WHEN 'YYYY-MM-DD' THEN regexp_extract(value, r'{YEAR_FIRST_PATTERN}')
                WHEN 'MM/DD/YYYY' THEN regexp_replace(regexp_extract(value, r'{MONTH_FIRST_PATTERN}'), r'(.+)\D(\d+)', '$2-$1')
            END, '/.', '--') AS date)""",
    "safe_json(value string) RETURNS variant": """
        CASE WHEN md5(value) =
                  try_variant_get(try_parse_json('[' || value || ',"' || md5(value) || '"]'), '$[1]', 'string')
             THEN try_parse_json(value) END""",
    "extract_court_from_filename(file_name string) RETURNS string": (
        f"coalesce(nullif(regexp_extract(file_name, r'{COUNTY_COURT}'), ''), nvl2(file_name, '{UNKNOWN_COURT}', NULL))"
    ),
    "calculate_file_hash(content string) RETURNS string": "md5(content)",
}


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs in the session. ``safe_json`` keeps the last value for a duplicate key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
