"""Tests for line parsing and reading directories of text files. Malformed lines are synthetic."""

import gzip

from kindred.sources.blocks import FeatureBlock
from kindred.sources.parsing import parse_feature_lines, parse_rating_lines
from kindred.sources.text import read_features, read_ratings
from tests.support import assert_same_rows, to_tuples

BLOCKS = [FeatureBlock("pair", 2), FeatureBlock("single", 1)]


def test_rejected_rating_line_reports_first_validation_error(table):
    reasons = {
        "": "blank",
        "  ": "blank",
        "\t": "few_fields",
        "x|2": "few_fields",
        "1｜2｜3": "few_fields",
        "x|y|z": "bad_user",
        "+1|2|3": "bad_user",
        "１|2|3": "bad_user",
        f"{10**18}|2|3": "bad_user",
        "1|2.0|z": "bad_item",
        "1|2|": "bad_rating",
        "1|2|.": "bad_rating",
        "1|2|3f": "bad_rating",
        "1|2|3\n": "bad_rating",
        "1|2|Infinity": "bad_rating",
        "1|2|-1e400": "bad_rating",
    }
    parsed = parse_rating_lines(table([(line,) for line in reasons], "raw_line string"))
    assert_same_rows(
        parsed, [(line, None, None, None, reason) for line, reason in reasons.items()]
    )


def test_fields_are_trimmed_and_extra_fields_ignored_or_rejected(table):
    lines = table(
        [(" 007 | 12 | +.5e1 ",), (f"{10**18 - 1}|0|2.|x|",)], "raw_line string"
    )
    lenient, strict = (
        parse_rating_lines(lines, extra).drop("raw_line") for extra in (True, False)
    )
    assert to_tuples(lenient) == [(7, 12, 5.0, None), (10**18 - 1, 0, 2.0, None)]
    assert to_tuples(strict) == [(7, 12, 5.0, None), (None, None, None, "extra_fields")]


def test_feature_lines_must_match_block_width(table):
    lines = [
        ("pair", "01| 1 |2e0"),
        ("single", "1|1|2"),
        ("pair", "1|1|"),
        ("single", "1|1e999"),
        ("single", "no separator"),
        ("Single", "1|1"),
    ]
    parsed = parse_feature_lines(
        table(lines, "block_name string, raw_line string"), BLOCKS
    )
    assert to_tuples(parsed.select("block_no", "user_id", "vals", "reason")) == [
        (1, 1, [1.0, 2.0], None),
        (2, None, None, "wrong_width"),
        (1, None, None, "bad_value"),
        (2, None, None, "bad_value"),
        (2, None, None, "bad_user"),
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    def encode_lines(user_ids, end="\n"):
        return "".join(f"{user_id}|1|1{end}" for user_id in user_ids).encode()

    (tmp_path / "part-2").write_bytes(encode_lines(range(61, 301)))
    (tmp_path / "part-0").write_bytes(encode_lines(range(1, 11), end="\r\n"))
    (tmp_path / "part-1.gz").write_bytes(gzip.compress(encode_lines(range(11, 61))))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines = read_ratings(session, str(tmp_path))
    assert_same_rows(
        lines.select("line_no", "user_id"), [(n, n) for n in range(1, 301)]
    )


def test_each_block_is_read_from_its_own_folder(spark, tmp_path):
    for name, line in (("pair", "1|2|3"), ("single", "1|4"), ("retired", "1|5")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text(line)
    lines = read_features(spark, str(tmp_path), BLOCKS)
    assert_same_rows(lines.select("block_no", "vals"), [(1, [2.0, 3.0]), (2, [4.0])])
