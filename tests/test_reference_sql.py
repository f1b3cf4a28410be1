"""Every report with a reference SQL statement matches it on the test tables.

The odd folder holds nulls, repeated rows and repeated keys; the smallest
scale folder holds the ordinary shape of the data.
"""

from __future__ import annotations

import os

import pytest

from compare import duckdb_rows, normalised, spark_rows
from conftest import data_dir
from iplens.plans import ad_traffic as A
from iplens.plans import blocks as B
from iplens.plans import quality as Q
from iplens.plans import reference_sql as R
from iplens.plans import rewrites as W
from iplens.plans import standard as S
from iplens.plans import visitors as V

CASES = {
    "ip_coverage_month": (S.ip_coverage_month, R.MONTHLY_COVERAGE_SQL),
    "unknown_ips_month": (S.unknown_ips_month, R.MONTHLY_UNKNOWN_IPS_SQL),
    "ip_coverage_all_dirs": (S.ip_coverage_all_dirs, R.WHOLE_LOG_COVERAGE_SQL),
    "ip_coverage_by_day": (S.ip_coverage_by_day, R.COVERAGE_BY_DIRECTORY_SQL),
    "ip_coverage_by_month": (S.ip_coverage_by_month, R.COVERAGE_BY_NAMED_MONTH_SQL),
    "covered_ip_views": (S.covered_ip_views, R.COVERED_IP_VIEWS_SQL),
    "page_view_ip_counts": (S.page_view_ip_counts, R.MONTHLY_IP_VIEWS_SQL),
    "top_ips_by_views": (S.top_ips_by_views, R.TOP_IPS_SQL),
    "top_unknown_ips": (S.top_unknown_ips, R.TOP_UNKNOWN_IPS_SQL),
    "unknown_ip_blocks": (S.unknown_ip_blocks, R.UNKNOWN_BLOCKS_SQL),
    "views_by_range_region": (S.views_by_range_region, R.VIEWS_BY_RANGE_REGION_SQL),
    "unknown_ip_nearest_range": (S.unknown_ip_nearest_range, R.NEAREST_RANGES_SQL),
    "month_dirs": (S.month_dirs, R.MONTH_DIRECTORIES_SQL),
    "scan_month_rows": (S.scan_month_rows, R.MONTH_ROWS_SQL),
    "preview_rows": (S.preview_rows, R.PREVIEW_SQL),
    "load_ip_ranges": (S.load_ip_ranges, R.VALID_RANGES_SQL),
    "range_line_rejects": (S.range_line_rejects, R.RANGE_REJECTS_SQL),
    "merged_ranges": (S.merged_ranges, R.MERGED_RANGES_SQL),
    "range_overlaps": (S.range_overlaps, R.RANGE_OVERLAPS_SQL),
    "encode_ipv4": (S.encode_ipv4, R.ENCODE_IPV4_SQL),
    "encode_ipv4_strict": (S.encode_ipv4_strict, R.ENCODE_IPV4_STRICT_SQL),
    "extract_city_region": (S.extract_city_region, R.CITY_REGION_SQL),
    "distinct_dsp_rows": (S.distinct_dsp_rows, R.DISTINCT_AD_ROWS_SQL),
    "valid_dsp_rows": (S.valid_dsp_rows, R.VALID_AD_ROWS_SQL),
    "dsp_rejects_by_reason": (S.dsp_rejects_by_reason, R.AD_REJECTS_SQL),
    "decode_binary_log": (S.decode_binary_log, R.DECODED_BINARY_SQL),
    "ip_row_counts": (S.ip_row_counts, R.AD_IP_COUNTS_SQL),
    "noisy_ips": (S.noisy_ips, R.NOISY_IPS_SQL),
    "once_seen_ips": (S.once_seen_ips, R.ONCE_SEEN_IPS_SQL),
    "capped_dsp_rows": (S.capped_dsp_rows, R.CAPPED_AD_ROWS_SQL),
    "resolve_locations": (S.resolve_locations, R.RESOLVED_KEYS_SQL),
    "location_conflicts": (S.location_conflicts, R.CONFLICTS_SQL),
    "location_key_count": (S.location_key_count, R.KEY_TOTALS_SQL),
    "ip_location_table": (S.ip_location_table, R.LOCATION_TABLE_SQL),
    "ip_location_table_city_differs": (S.ip_location_table_city_differs, R.LOCATION_TABLE_CITY_DIFFERS_SQL),
    "ip_location_table_binary_day": (S.ip_location_table_binary_day, R.BINARY_DAY_LOCATION_TABLE_SQL),
    "location_table_changes": (S.location_table_changes, R.LOCATION_CHANGES_SQL),
    "dsp_ip_coverage": (S.dsp_ip_coverage, R.AD_COVERAGE_SQL),
    "location_range_agreement": (S.location_range_agreement, R.LOCATION_RANGE_AGREEMENT_SQL),
    "word_count": (S.word_count, R.WORD_COUNT_SQL),
    "vocabulary_size": (S.vocabulary_size, R.VOCABULARY_SQL),
    "line_stats": (S.line_stats, R.LINE_STATS_SQL),
    "line_stats_by_file": (S.line_stats_by_file, R.LINE_STATS_BY_FILE_SQL),
    "lines_containing": (S.lines_containing, R.LINES_CONTAINING_SQL),
    "tokens": (S.tokens, R.TOKENS_SQL),
    "word_count_by_file": (S.word_count_by_file, R.WORD_COUNT_BY_FILE_SQL),
    "top_words": (S.top_words_report, R.TOP_WORDS_SQL),
    "write_unknown_ips": (B.write_unknown_ips, R.MONTHLY_UNKNOWN_IPS_SQL),
    "write_location_csv": (B.write_location_csv_report, R.LOCATION_TABLE_SQL),
    "project_ip": (B.project_ip, R.PROJECTED_IPS_SQL),
    "filter_nonempty_ip": (B.filter_nonempty_ip, R.NONEMPTY_IP_ADS_SQL),
    "filter_location_parts": (B.filter_location_parts, R.LOCATION_PARTS_ADS_SQL),
    "filter_public_ip": (B.filter_public_ip, R.PUBLIC_IP_ADS_SQL),
    "split_by_multiplicity": (B.split_by_multiplicity, R.MULTIPLICITY_SQL),
    "range_semi_join": (B.range_semi_join, R.COVERED_IPS_SQL),
    "exclude_frequent_keys": (B.exclude_frequent_keys, R.CAPPED_AD_ROWS_SQL),
    "attach_key_count": (B.attach_key_count, R.ROWS_WITH_KEY_COUNT_SQL),
    "count_rows": (B.count_rows, R.ROW_COUNTS_SQL),
    "distinct_keys": (B.distinct_keys, R.DISTINCT_VIEW_IPS_SQL),
    "sql_count_by_key": (B.sql_count_by_key, R.SQL_IP_COUNTS_SQL),
    "count_keys": (B.count_keys, R.DISTINCT_KEY_TOTALS_SQL),
    "union_location_classes": (B.union_location_classes, R.LOCATION_CLASSES_SQL),
    "location_table_reach": (Q.location_table_reach_report, R.LOCATION_TABLE_REACH_SQL),
    "late_page_views_by_dir": (Q.late_page_views_by_dir, R.LATE_ROWS_BY_DIR_SQL),
    "visitor_sessions": (V.visitor_sessions, R.VISITOR_SESSIONS_SQL),
    "visitor_households": (V.visitor_households, R.VISITOR_HOUSEHOLDS_SQL),
    "ad_request_bursts": (A.ad_request_bursts, R.AD_REQUEST_BURSTS_SQL),
    "campaign_reach": (A.campaign_reach, R.CAMPAIGN_REACH_SQL),
    "disjoint_ip_ranges": (W.disjoint_ip_ranges, R.DISJOINT_RANGES_SQL),
    "filled_ad_locations": (W.filled_ad_locations, R.FILLED_LOCATIONS_SQL),
    "word_pairs": (S.word_pairs, R.WORD_PAIRS_SQL),
    "unknown_ad_ips_by_source": (Q.unknown_ad_ips_by_source_report, R.UNKNOWN_AD_IPS_BY_SOURCE_SQL),
}


@pytest.mark.parametrize("folder", os.environ.get("IPLENS_SQL_FOLDERS", "odd,sf0.001").split(","))
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, folder):
    report, sql = CASES[name]
    root = str(data_dir() / folder)
    df = report(spark, root)
    got = normalised(spark_rows(df))
    want = normalised(duckdb_rows(root, sql))
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference has {len(want)}"
    assert got == want
