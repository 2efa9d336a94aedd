"""Direct stake queries: raw holdings, cleaned holdings and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.functions.csv_lines import parse_stake_lines
from lookthrough.jobs.stakes import StakeTable, clean_with_quarantine
from lookthrough.operators import quality
from lookthrough.operators.stakes import (
    STANDARD_COLUMNS,
    filter_valid_pairs,
    clean_stakes,
    get_distinct_links,
    aggregate_holdings,
)
from lookthrough.plans.scratch import new_scratch_path
from lookthrough.sources.register import read_table, read_tables

LINKS_SQL = (
    "SELECT DISTINCT party_id, child_id FROM relations WHERE party_id <> child_id"
)
FINITE_SHARE_SQL = "CASE WHEN isfinite(relations_value) THEN relations_value ELSE 0 END"


def read_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_links(read_table(spark, data_dir, "relations"))


def read_held_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_pairs(read_table(spark, data_dir, "relations")).select(
        "child_id"
    )


def read_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stakes(read_table(spark, data_dir, "relations"))


PARTY_LIST_SQL = f"""
WITH links AS ({LINKS_SQL})
SELECT node_id,
       (SELECT count(*) FROM links WHERE party_id = node_id) AS held_count,
       (SELECT count(*) FROM links WHERE child_id = node_id) AS holder_count,
       node_id IN (SELECT party_id FROM parties) AS is_registered
FROM (SELECT party_id AS node_id FROM relations UNION SELECT child_id FROM relations)
WHERE node_id IS NOT NULL
"""


def party_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every party in the ownership graph with its counts of direct holdings and holders."""
    return quality.compute_party_degrees(
        *read_tables(spark, data_dir, "relations", "parties")
    )


DIRECT_HOLDINGS_SQL = f"""
SELECT party_id, child_id, count(*) AS row_count, sum({FINITE_SHARE_SQL}) AS relations_value
FROM relations WHERE party_id <> child_id GROUP BY party_id, child_id
"""


def direct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the direct share and source row count for each holder-company pair."""
    return aggregate_holdings(read_table(spark, data_dir, "relations"))


CLEAN_HOLDINGS_SQL = """
SELECT party_id, child_id,
       relations_value / greatest(sum(relations_value) OVER (PARTITION BY child_id), 1) AS share
FROM (SELECT * FROM relations
      WHERE party_id <> child_id AND relations_value > 0 AND relations_value <= 1
      QUALIFY row_number() OVER (PARTITION BY party_id, child_id
                                 ORDER BY reported_on DESC NULLS LAST, relations_value DESC) = 1)
"""


def clean_holdings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest valid stake per pair and write invalid rows to ``out_dir/quarantine``."""
    out_dir = out_dir or new_scratch_path(spark, "cleaning")
    return clean_with_quarantine(
        read_table(spark, data_dir, "relations"), f"{out_dir}/quarantine"
    )


CSV_LINE_VALIDATION_SQL = r"""
WITH split AS (
  SELECT file_name, line_no,
         regexp_full_match(line_text || ',', '(([^,"]|"[^"]*")*,){3}') AS has_three,
         [regexp_replace(trim(field, ' '), '^"(.*)"$', '\1', 's')
          FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS f
  FROM relation_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''),
typed AS (
  SELECT *,
         if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS holder,
         if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS company,
         CASE WHEN f[3] = '' THEN 0
              WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(f[3] AS DOUBLE) END AS share
  FROM split)
SELECT file_name, line_no,
       CASE WHEN NOT has_three THEN 'field_count'
            WHEN f[1] = '' OR f[2] = '' THEN 'missing_id'
            WHEN holder IS NULL OR company IS NULL THEN 'bad_id'
            WHEN share IS NULL OR NOT isfinite(share) THEN 'bad_share'
            ELSE 'ok' END AS status,
       if(status = 'ok', holder, NULL) AS party_id,
       if(status = 'ok', company, NULL) AS child_id,
       if(status = 'ok', share, NULL) AS relations_value
FROM typed
"""


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw CSV line into a typed stake, or report why it failed validation."""
    lines = read_table(spark, data_dir, "relation_lines").filter("line_no <> 1")
    header = F.lit(list(STANDARD_COLUMNS))
    return parse_stake_lines(lines, header, STANDARD_COLUMNS).drop("line_text")


RELATION_QUALITY_REPORT_SQL = """
WITH paired AS (SELECT * FROM relations WHERE party_id IS NOT NULL AND child_id IS NOT NULL),
counts AS (
  SELECT count(*) FILTER (r.party_id IS NULL OR child_id IS NULL) AS null_id,
         count(*) FILTER (relations_value IS NULL) AS null_share,
         count(*) FILTER (relations_value = 0) AS zero_share,
         count(*) FILTER (relations_value < 0 OR relations_value > 1) AS out_of_range,
         count(*) FILTER (r.party_id = child_id) AS self_holding,
         count(*) FILTER (r.party_id IS NOT NULL AND holder.party_id IS NULL
                          OR child_id IS NOT NULL AND company.party_id IS NULL) AS unknown_party,
         count(*) FILTER (company.party_kind = 'person') AS person_held
  FROM relations r
  LEFT JOIN parties holder ON holder.party_id = r.party_id
  LEFT JOIN parties company ON company.party_id = r.child_id)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE row_count)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT relations) FROM relations
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (party_id, child_id)) FROM paired
"""


def relation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw stakes with each data quality issue that would distort ownership results."""
    return quality.count_defects(*read_tables(spark, data_dir, "relations", "parties"))


SHARE_SUM_CHECK_SQL = f"""
SELECT child_id, if(share_sum > 1, 'over', 'under') AS finding, share_sum, row_count, unknown_count
FROM (SELECT child_id, sum({FINITE_SHARE_SQL}) AS share_sum, count(*) AS row_count,
             count(*) FILTER (isfinite(relations_value) IS NOT TRUE) AS unknown_count
      FROM relations WHERE child_id IS NOT NULL GROUP BY child_id)
WHERE round(share_sum, 9) NOT BETWEEN 0.999 AND 1.001
"""


def share_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose reported direct shares do not sum to 100%."""
    return quality.find_unbalanced_companies(read_table(spark, data_dir, "relations"))


def approx_stake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate share quantiles and distinct counts of the raw stakes by holder type."""
    return quality.profile_stakes(*read_tables(spark, data_dir, "relations", "parties"))


USABLE_CHANGES_SQL = """
SELECT DISTINCT * FROM relation_changes
WHERE party_id IS NOT NULL AND child_id IS NOT NULL AND change_kind IN ('set', 'end')
"""
STAKES_AFTER_CHANGES_SQL = """
WITH last_change AS (
  SELECT * FROM ({changes})
  QUALIFY row_number() OVER (PARTITION BY party_id, child_id
                             ORDER BY effective_at DESC, change_id DESC) = 1)
SELECT party_id, child_id, relations_value, reported_on
FROM relations ANTI JOIN last_change USING (party_id, child_id)
WHERE party_id IS NOT NULL AND child_id IS NOT NULL
UNION ALL
SELECT party_id, child_id, relations_value, NULL FROM last_change WHERE change_kind = 'set'
"""
CURRENT_REPORTS_SQL = STAKES_AFTER_CHANGES_SQL.format(changes=USABLE_CHANGES_SQL)
RELATION_CHANGES_MERGE_SQL = (
    f"SELECT * EXCLUDE (reported_on) FROM ({CURRENT_REPORTS_SQL})"
)


def relation_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the direct stakes to ``out_dir``, merge in the change feed and return the result."""
    out_dir = out_dir or new_scratch_path(spark, "merge")
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    stake_table = StakeTable(spark, out_dir)
    stake_table.initialise(relations)
    stake_table.merge(changes)
    return stake_table.read()
