"""Fuzz tests that compare the regex-based parsers with Python's parsers on synthetic input."""

import csv
import io
from random import Random

from pyspark.sql import functions as F

from millrace.functions.delimited import csv_cells, csv_records
from millrace.functions.documents import Json, read_document
from millrace.functions.scalars import to_decimal, to_double, to_long
from millrace.functions.times import iso_timestamp
from millrace.jobs.hl7 import hl7_landing_ingest
from tests.expected import assert_matches_spec
from tests.helpers import at, evaluate, land
from tests.models import values

NUM_CASES = 20_000


def generate_mutations(valid_texts: list[str], tokens: list[str]) -> list[str]:
    """Generate variants of ``valid_texts`` with up to three deletions, replacements or insertions."""
    rng, texts = Random(valid_texts[0]), []
    for text in rng.choices(valid_texts, k=NUM_CASES):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *tokens])
                + text[index + rng.randrange(2) :]
            )
        texts.append(text)
    return sorted(set(texts))


def assert_matches_model(column_fn, model, texts: list[str]) -> None:
    results = zip(texts, evaluate(column_fn, texts), map(model, texts))
    assert [result for result in results if result[1] != result[2]] == []


def test_json_parsing_matches_python():
    def model(text):
        document = values.parse(text)
        return None if document is None else values.compact(document)

    valid_texts = [
        '{"a": 1.50, "b\\"": ["x 2.0,", -3e2, 10, true], "c": {"d": 0.25}}',
        "1.0",
        '"\\\\"',
    ]
    texts = generate_mutations(valid_texts, [*'{}[]",:\\ .-+eE019', "null", "é"])
    assert_matches_model(lambda text: read_document(text, Json.json), model, texts)


def test_csv_parsing_matches_python():
    def model(text):
        rows = csv.reader(io.StringIO(text, newline=""))
        return [[cell or None for cell in row] for row in rows if row]

    texts = generate_mutations(['a,"b,""c""",\r\n"d\ne", f\n'], [*'",\r\n \\x'])
    assert_matches_model(
        lambda text: F.transform(csv_records(text), csv_cells), model, texts
    )


def test_number_parsing_matches_python():
    texts = generate_mutations(
        ["-12.505", "9223372036854775807", "1.5e2", "0.99"], [*"+-. e059d"]
    )
    assert_matches_model(to_decimal, values.money, texts)
    assert_matches_model(to_double, values.double, texts)
    assert_matches_model(to_long, values.long, texts)


def test_iso_timestamp_parsing_matches_python():
    valid_texts = ["2024-02-29T23:59:59.1234567+05:30", "2025-03-09T02:30:00Z"]
    assert_matches_model(
        iso_timestamp, values.instant, generate_mutations(valid_texts, [*"0139-:.TZ "])
    )


def test_hl7_batch_parsing_matches_python(spark, tmp_path):
    valid_texts = [
        " FHS|\r\nMSH|^~\\&|a||||||ORU|1\rpid|x \n\nMSH#\rZ1#y\rBTS\r",
        "MSH|\r \rMSH\rPID",
    ]
    texts = generate_mutations(
        valid_texts,
        [*"\r\n \t|#^", "MSH", "msh", "FTS", "\u00a0", "\x0b", "\x1c", "😀"],
    )
    files = (
        {
            "file_name": f"{text!r}.hl7",
            "payload": text,
            "is_base64": False,
            "create_time": at(0),
        }
        for text in texts
    )
    land(tmp_path, "hl7_files", files)
    assert_matches_spec(
        "hl7_landing_ingest", hl7_landing_ingest(spark, str(tmp_path)), tmp_path
    )
