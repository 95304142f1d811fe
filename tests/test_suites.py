"""Tests for loading expectation suites from YAML. The files are synthetic, and some are intentionally malformed."""

import pytest

from tests.comparison import assert_rows_equal
from tests.made_up import table
from wellwarden.operators import quality
from wellwarden.sources.suites import read_suites

EDITED_SUITE_YAML = """
expectations:   # Layout and order of keys do not matter.
- {kwargs: &share {column: share, max_value: 1.0e+2}, type: expect_column_values_to_be_between}
- type: "expect_column_values_to_be_between"
  kwargs:
      <<: *share
      max_value: 105
- {type: expect_compound_columns_to_be_unique, kwargs: {column_list: [asset_id]}}
- {type: expect_column_values_to_be_between, kwargs: {column: share, max_value: high}}
- {type: expect_column_values_to_not_be_null, kwargs: {column: asset_id, mostly: 0.5}}
- {type: expect_column_values_to_not_be_null, kwargs: {column: [asset_id]}}
- {type: expect_miracles, kwargs: {column: share}}
- just words
suite_name: gold_by_hand
"""


def test_reports_every_expectation_despite_invalid_entries(spark, tmp_path):
    (tmp_path / "gold.yml").write_text(EDITED_SUITE_YAML)
    (tmp_path / "other.yml").write_text(
        "{suite_name: bronze_checks, expectations: [{type: x}]}"
    )
    gold_df = table(
        spark,
        "asset_id string, share double",
        [(None, 105.0), (None, None), ("P", 100.0)],
    )
    report_df = quality.run_suites(
        read_suites(spark, str(tmp_path / "*.yml")), {"gold": gold_df}
    )
    expected = [
        (1, 3, 1, "fail"),
        (2, 3, 0, "pass"),
        (3, 3, 2, "fail"),
        (1, None, None, "error"),
    ]
    expected += [(position, 3, None, "error") for position in range(4, 9)]
    assert_rows_equal(report_df.drop("suite_name", "expectation_type"), expected)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "suite_name: [",
        "suite_name: gold",
        "{suite_name: gold, expectations: 3}",
        "!!java.io.File [x]",
    ],
)
def test_malformed_file_error_includes_filename(spark, tmp_path, text):
    (tmp_path / "broken.yml").write_text(text)
    with pytest.raises(ValueError, match="broken.yml is malformed"):
        read_suites(spark, str(tmp_path / "broken.yml"))


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no suite file at .*absent.yml"):
        read_suites(spark, str(tmp_path / "absent.yml"))
