import hashlib
import io
import itertools
import re
from unittest.mock import Mock

import pytest
import zstandard

from roadpace.llm import infilling
from roadpace.llm.infilling import ZstdCodec, FimConfig
from tests.llm.samples import make_df, prose

TEXTS_SCHEMA = "doc_id long, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_units(text: str, unit: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)


def reference_infill(
    doc_id: int | None, text: str, unit: str = "line", config: FimConfig = FimConfig()
) -> tuple:
    """Apply FIM to uncompressed text, returning (id, unit count, format, prefix length, middle length, output)."""
    units = split_units(text, unit)
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")
    random_ints = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or random_ints[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_ints[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if random_ints[3] % 100 < config.suffix_first_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize(
    ("unit", "frame_bytes", "cuts"),
    [("line", 64, FimConfig()), ("char", 2**14, FimConfig(1, 60, 20))],
)
def test_fim_examples_match_plain_text_reference(
    spark, tmp_path, unit, frame_bytes, cuts
):
    texts = [
        prose(i, 4 * i, ("de", "ru")[i % 2]).replace(". ", ".\n") for i in range(60)
    ]
    texts += [
        None,
        "\n",
        "\n\n\n",
        "a\r\nb c\n",
        "x <M> y\nz",
        "<\nP>\n<S",
        "😀" * 99,
        "a line\n" * 200_000,
    ]
    rows = [*enumerate(texts, -5), (9, texts[14]), (None, texts[30])]
    documents_df = make_df(
        spark, rows, TEXTS_SCHEMA, ["frames", "n", "form", "_fields"]
    )
    infilling.to_frames(documents_df, unit, frame_bytes).write.parquet(
        f"{tmp_path}/frames"
    )
    examples_df = infilling.apply_fim(spark.read.parquet(f"{tmp_path}/frames"), cuts)

    def sort_by_id(records) -> list[tuple]:
        return sorted(map(tuple, records), key=lambda row: str(row[0]))

    expected = [
        reference_infill(doc_id, text or "", unit, cuts) for doc_id, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert sort_by_id(infilling.with_text(examples_df).collect()) == sort_by_id(
        expected
    )
    assert sort_by_id(infilling.with_digests(examples_df).collect()) == sort_by_id(
        (*row[:-1], sha256(row[-1]), sha256(text or ""))
        for row, (_, text) in zip(expected, rows)
    )


@pytest.mark.parametrize("unit", infilling.UNITS)
@pytest.mark.parametrize("text", ["\n\né😀 a long line\nб\n\nend", "one\ntwo\n"])
def test_splits_at_any_two_positions_regardless_of_frame_boundaries(unit, text):
    codec = ZstdCodec()
    units = split_units(text, unit)
    for frame_bytes in (1, 2, 3, 4, 7, 100):
        compressed = infilling.compress_frames(codec, text.encode(), unit, frame_bytes)
        for start, end in itertools.combinations_with_replacement(
            range(len(units) + 1), 2
        ):
            prefix, middle, suffix = map(
                "".join, (units[:start], units[start:end], units[end:])
            )
            *char_counts, frames = infilling.rearranged(
                codec, *compressed, unit, "spm", [start, end]
            )
            stream = zstandard.ZstdDecompressor().stream_reader(
                io.BytesIO(b"".join(frames)), read_across_frames=True
            )
            assert char_counts == [len(prefix), len(middle)]
            assert stream.read().decode() == f"<S>{suffix}<P>{prefix}<M>{middle}"
            assert infilling.digests(codec, frames, "spm")[1] == sha256(text)


def test_decompresses_only_frames_containing_split_points():
    codec = ZstdCodec()
    frames, units, chars = infilling.compress_frames(
        codec, b"".join(b"line %d\n" % n for n in range(1000)), "line", 100
    )
    codec.unpack = Mock(wraps=codec.unpack)
    *_, rearranged_frames = infilling.rearranged(
        codec, frames, units, chars, "line", "psm", [300, 700]
    )
    assert codec.unpack.call_count == len(set(frames) - set(rearranged_frames)) == 2


def test_restores_original_from_output_text_and_format_alone():
    codec, output = ZstdCodec(), "<P>a<\n<S>c<M><b\n"
    frames, *_ = infilling.compress_frames(codec, output.encode(), "line", 2)
    assert infilling.digests(codec, frames, "psm") == (
        sha256(output),
        sha256("a<\n<b\nc"),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        infilling.with_digests(
            infilling.apply_fim(infilling.to_frames(make_df(spark, [], TEXTS_SCHEMA)))
        ).collect()
        == []
    )
