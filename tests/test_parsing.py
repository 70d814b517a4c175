"""Tests for JSON request and CSV upload parsing, using Python's standard library parsers as the reference.

The malformed request bodies and files are synthetic test data.
"""

import csv
import io
import json
import math
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, transform

from churn_spark.domain import LIFETIME, PREDICTION
from churn_spark.functions import csv_text
from churn_spark.operators import uploads
from churn_spark.plans import scoring
from churn_spark.sources.csv_files import read_upload_folder
from churn_spark.sources.store import Store
from churn_spark.sources.tables import REQUESTS_TABLE, UPLOADS_TABLE
from tests.awkward_tables import BOM
from tests.support import AS_OF, assert_same_rows, create_df, make_source

CSV_HEADER = ",".join(LIFETIME.features)
RECENCY_FEATURE = LIFETIME.features[0]
LAPSED = "400,0.01,0.05,1,4"
LOYAL = "2,2,8,90,360"


def reference_parse_csv(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def reference_parse_recency(body: str | None) -> float | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        payload = json.loads(
            body or "", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    text = payload.get(RECENCY_FEATURE) if isinstance(payload, dict) else None
    is_number = isinstance(text, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text, re.A | re.I
    )
    return float(text) if is_number and math.isfinite(float(text)) else None


def test_csv_parsing_matches_stdlib_csv_module(spark):
    rng = random.Random(7)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(4000)]
    text_col = col("text")
    parsed_col = transform(
        csv_text.split_records(text_col),
        lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
    )
    df = create_df(spark, "text string", zip(texts)).select(
        text_col, csv_text.has_unclosed_quote(text_col), parsed_col
    )
    for document, has_unclosed_quote, records in df.collect():
        assert has_unclosed_quote == (
            reference_parse_csv(document + "\nend")[-1] != ["end"]
        ), repr(document)
        assert has_unclosed_quote or records == reference_parse_csv(document), repr(
            document
        )


def create_uploads_df(spark, contents):
    return create_df(
        spark,
        UPLOADS_TABLE,
        [(n, AS_OF, "a.csv", content) for n, content in enumerate(contents)],
    )


def test_first_validation_error_determines_upload_status(spark):
    long_note = '"' + 'a ""long"" note,\n' * 50_000 + '"'
    cases = {
        BOM + "\r\n\n": ("empty", None, None, None),
        'a,b\n1,"2': ("malformed", None, None, None),
        "a,b\n1,2,3": ("malformed", None, None, None),
        f" {CSV_HEADER} \nx": (
            "missing_column",
            f"avg_order_total_monthly,{RECENCY_FEATURE}",
            None,
            None,
        ),
        f"{CSV_HEADER}\n1,2,3,4, ": ("bad_value", None, None, None),
        f"{CSV_HEADER}\n1,2,3,4,1e999": ("bad_value", None, None, None),
        BOM + CSV_HEADER: ("ok", None, 0, 0),
        f'{CSV_HEADER},{RECENCY_FEATURE}\n\n"1", 2 ,3,4,5,junk\n1,2\n,,,,': (
            "ok",
            None,
            3,
            2,
        ),
        f"{CSV_HEADER}\n"
        + "1,2,3,4,5\n" * 12_000
        + "soon": ("bad_value", None, None, None),
        f"{CSV_HEADER},note\n"
        + "1,2,3,4,5\n" * 30_000
        + f"1,2,3,4,5,{long_note}": ("ok", None, 30_001, 0),
    }
    validated_df = uploads.validate_uploads(
        uploads.parse_lines(create_uploads_df(spark, cases))
    )
    assert_same_rows(
        validated_df.select(
            "upload_id", "status", "missing_columns", "n_records", "n_incomplete"
        ),
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )


UPLOADED_FILES = {
    "plain.csv": f'note,{CSV_HEADER},segment\r\n" two\r\nlines, ""quoted"" ",{LAPSED},007\r\nshort,1\r\n',
    "again.CSV": f"{PREDICTION},{CSV_HEADER}\nstale,{LOYAL}",
    "bare.csv": CSV_HEADER,
    "wrong (2) + é%.csv": "customer_id\n1",
    "blank.csv": "",
}
EXPECTED_OUTPUTS = [
    [
        ["note", *LIFETIME.features, "segment", PREDICTION],
        [' two\r\nlines, "quoted" ', *LAPSED.split(","), "007", "1"],
        ["short", "1", "", "", "", "", "", ""],
    ],
    [[PREDICTION, *LIFETIME.features], ["0", *LOYAL.split(",")]],
    [[*LIFETIME.features, PREDICTION]],
]


def read_csv_parts(folder: Path) -> list[list[str]]:
    """Concatenate a folder's CSV part files under one header, asserting that every part has the same header."""
    parts = [
        reference_parse_csv(path.read_bytes().decode())
        for path in sorted(folder.iterdir())
    ]
    assert all(path.suffix == ".csv" for path in folder.iterdir()) and all(
        part[0] == parts[0][0] for part in parts
    )
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def score_and_read_uploads(
    spark, model, contents, output_dir: str, lines_per_part: int
) -> list[list[list[str]]]:
    lines_df = uploads.score_lines(
        uploads.parse_lines(
            create_uploads_df(spark, contents), lines_per_part=lines_per_part
        ),
        model,
    )
    uploads.write_scored_uploads(
        uploads.filter_accepted_lines(lines_df, uploads.validate_uploads(lines_df)),
        output_dir,
    )
    return [read_csv_parts(folder) for folder in sorted(Path(output_dir).iterdir())]


def test_part_files_reassemble_and_one_invalid_part_rejects_the_upload(
    spark, lifetime_model, out
):
    csv_with_bad_last_row = f"{CSV_HEADER}\n{LOYAL}\n{LOYAL}\n{LOYAL}\nsoon"
    assert (
        score_and_read_uploads(
            spark,
            lifetime_model,
            [*UPLOADED_FILES.values(), csv_with_bad_last_row],
            out,
            lines_per_part=2,
        )
        == EXPECTED_OUTPUTS
    )


def test_parse_lines_keeps_only_header_when_feature_columns_are_missing(spark):
    assert (
        uploads.parse_lines(
            create_uploads_df(spark, ["a,b\n" + "1,2\n" * 20_000])
        ).count()
        == 1
    )


def test_large_upload_is_written_as_part_files_readable_as_uploads(
    spark, small, tmp_path, out
):
    content = f"note,{CSV_HEADER}\n" + "".join(
        f'"n\n{n}",{LOYAL}\n' for n in range(12_000)
    )
    source = make_source(
        tmp_path / "source", small, score_uploads=[(7, AS_OF, "long.csv", content)]
    )
    scoring.score_batch(spark, source, output_dir=out)
    scored_dir = Path(Store(spark, out).path("scored"))
    assert [
        row[:-1] for row in read_csv_parts(scored_dir / "upload_id=7")
    ] == reference_parse_csv(content)
    read_back = sorted(
        read_upload_folder(spark, str(scored_dir))
        .select("file_name", "content")
        .collect()
    )
    assert (
        read_back
        == [(path.name, path.read_text()) for path in sorted(scored_dir.glob("*/*"))]
        and len(read_back) == 3
    )


def test_arbitrary_text_round_trips_unchanged(spark, lifetime_model, out):
    rng, buffer = random.Random(8), io.StringIO()
    texts = [
        ["".join(rng.choices('a ,"\r\n\\店', k=rng.randrange(5))) for _ in range(2)]
        for _ in range(500)
    ]
    rows = [
        ["a", *LIFETIME.features, "b"],
        *([first, *LOYAL.split(","), last] for first, last in texts),
    ]
    csv.writer(buffer).writerows(rows)
    (output_rows,) = score_and_read_uploads(
        spark, lifetime_model, [buffer.getvalue()], out, lines_per_part=64
    )
    assert [row[:-1] for row in output_rows] == rows


def test_score_batch_writes_scored_files_for_csv_directory(spark, small, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in UPLOADED_FILES.items():
        (input_dir / name).write_bytes(content.encode())
    for _ in range(2):
        records_df = scoring.score_batch(
            spark, small, csv_dir=str(input_dir), output_dir=out
        )

    store = Store(spark, out)
    outputs = [
        reference_parse_csv(path.read_bytes().decode())
        for path in Path(store.path("scored")).glob("*/part-*")
    ]
    assert sorted(outputs) == sorted(EXPECTED_OUTPUTS)
    assert records_df.count() == 3
    rejected_df = store.read("rejected").select("file_name", "reason")
    assert_same_rows(
        rejected_df, [("wrong (2) + é%.csv", "missing_column"), ("blank.csv", "empty")]
    )


def test_score_csv_export_preserves_text_and_tolerates_bad_values(
    spark, small, tmp_path, out
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        f'code,{CSV_HEADER}\n" 007, ""x""",{LAPSED}\nb,soon,1,1,1,1\n'
    )
    scoring.score_csv_export(spark, str(export_path), model_dir=small, output_dir=out)
    assert read_csv_parts(Path(out, "export.csv.scored")) == [
        ["code", *LIFETIME.features, PREDICTION],
        [' 007, "x"', *LAPSED.split(","), "1"],
        ["b", "soon", "1", "1", "1", "1", ""],
    ]


def test_score_csv_export_handles_splits_inside_quotes_and_overwrites_on_rerun(
    spark, small, tmp_path, out
):
    rng = random.Random(9)
    buffer = io.StringIO()
    export_dir = tmp_path / "my exports"
    notes = [
        "".join(
            rng.choices(
                ["\n", "\n", '"', f"\nx,{LOYAL}\n", "\\", "店"], k=rng.randrange(9)
            )
        )
        for _ in range(400)
    ]
    rows = [
        ["note", *LIFETIME.features],
        *([note, *LAPSED.split(",")] for note in notes),
    ]
    csv.writer(buffer).writerows(rows)
    export_dir.mkdir()
    (export_dir / "a é.csv").write_bytes((BOM + buffer.getvalue() + "\r\n").encode())
    (export_dir / "b.csv").write_text(
        f"{CSV_HEADER},segment\n\n +2 ,2.0,8,9e1,360,NA\n7d"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    def score_exports() -> list:
        return scoring.score_csv_export(
            session,
            str(export_dir),
            model_dir=small,
            output_dir=out,
            records_per_part=150,
        ).collect()

    expected_b = [
        (None, "NA", " +2 ", "2.0", "8", "9e1", "360", None, 0),
        (None, None, "7d", *[None] * 6),
    ]
    expected_a = [
        ("a é.csv", None, None, *LAPSED.split(","), note or None, 1) for note in notes
    ]
    assert_same_rows(
        score_exports(), expected_a + [("b.csv", *row) for row in expected_b]
    )
    assert [row[:-1] for row in read_csv_parts(Path(out, "a é.csv.scored"))] == rows

    (export_dir / "a é.csv").write_text(CSV_HEADER)
    assert len(score_exports()) == 2 and read_csv_parts(
        Path(out, "a é.csv.scored")
    ) == [[*LIFETIME.features, PREDICTION]]
    for content in ("note\nx", ""):
        (export_dir / "b.csv").write_text(content)
        with pytest.raises(ValueError, match="Missing columns"):
            score_exports()
