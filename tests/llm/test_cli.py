"""Test that each CLI job writes its expected outputs. All text and data corruption are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.cli import main
from tallyhouse.llm.token_counts import DEFAULT_VOCABULARY
from tallyhouse.llm.warc.records import encode_record
from tests.llm.support import generate_words, write_table


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inputs")
    text = " ".join(generate_words(Random(1), 60))
    rows = [
        (1, text, "en", "web"),
        (2, text, "en", "web"),
        (3, "Write to ann@example.org", "en", "mail"),
    ]
    write_table(
        folder,
        "documents",
        rows,
        "doc_id bigint, text string, lang string, source string",
    )
    write_table(folder, "benchmark", [(1, text)], "item_id bigint, text string")
    messages = [(1, 1, "user", "Why?"), (1, 2, "assistant", "> Why?\nBecause.")]
    write_table(
        folder,
        "messages",
        messages,
        "thread_id bigint, message_id bigint, role string, text string",
    )
    (folder / "archive.warc").write_bytes(
        b"junk" + encode_record({"WARC-Type": "resource"}, b"page") * 2
    )
    return {path.stem: str(path) for path in folder.iterdir()}


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("salvage archive", {"records": 2, "gaps": 1}),
        ("conversations messages", {"conversations": 2}),
        ("quality documents", {"ledger": 3, "verdicts": 3, "ablations": 20}),
        ("personal-data documents", {"redacted": 3}),
        ("repeated-lines documents", {"trimmed": 3}),
        ("near-duplicates documents", {"distinct": 2}),
        ("benchmark-overlap documents benchmark", {"passages": 2, "contamination": 3}),
        ("mixture documents", {"shares": 5}),
        ("shards documents 2", {"shards": 3}),
        (f"tokens documents {DEFAULT_VOCABULARY}", {"tokens": 3}),
    ],
)
def test_job_writes_expected_outputs(inputs, tmp_path, command, expected):
    main([*(inputs.get(arg, arg) for arg in command.split()), str(tmp_path)])
    assert {
        name: pq.read_table(tmp_path / name).num_rows for name in expected
    } == expected


def test_existing_output_is_not_overwritten(inputs, tmp_path):
    command = ["shards", inputs["documents"], "1", str(tmp_path)]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
