"""Deletion of repeated passages against a search of every run of lines."""

from __future__ import annotations

import random

import pytest

from castlens.llm.line_dedup import documents_without_repeats, drop_repeated_lines
from tests.llm.rows import sentence

SCHEMA = "doc_id long, text string, removed_words string, note string"


def line(rng: random.Random, n: int | None = None) -> str:
    return " ".join(sentence(rng, n or rng.randint(3, 14))) + rng.choice(".!?")


@pytest.fixture(scope="module")
def case():
    """Texts of unique lines, some with shared passages; the lines of each text."""
    rng = random.Random(11)
    passages = [[line(rng) for _ in range(12)] for _ in range(5)]
    short = line(rng, 12)
    texts = {}
    for doc_id in range(60):
        lines = [line(rng) for _ in range(rng.randint(1, 20))]
        if doc_id % 3 == 0:
            start = rng.randint(0, 4)
            at = rng.randint(0, len(lines))
            lines[at:at] = rng.choice(passages)[start : start + rng.randint(3, 8)]
        if doc_id % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), short)
        if doc_id % 25 == 24:
            lines = texts[doc_id - 3][:]
        texts[doc_id] = lines
    return texts, short


def words(lines: list[str]) -> int:
    return sum(len(x.split()) for x in lines)


def test_repeats_go_and_first_places_stay(spark, case):
    texts, short = case
    rng = random.Random(2)
    rows = [(i, "".join(x + rng.choice([" ", "\n", "  \n"]) for x in lines), "old", "kept") for i, lines in texts.items()]
    out = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    kept = {i: [x in out[i].text for x in lines] for i, lines in texts.items()}
    for i, lines in texts.items():
        assert out[i].note == "kept"
        assert out[i].removed_words == words([x for x, k in zip(lines, kept[i]) if not k])
        earlier = [texts[j] for j in range(i)]
        for at, x in enumerate(lines):
            assert kept[i][at] or any(x in e for e in earlier)  # every deleted line stands earlier
            assert kept[i][at] or x != short or any(kept[i][b] is False for b in (at - 1, at + 1) if 0 <= b < len(lines))
        for low in range(len(lines)):
            for high in range(low + 1, len(lines) + 1):
                run = lines[low:high]
                if words(run) >= 40 and any(e[k : k + len(run)] == run for e in earlier for k in range(len(e))):
                    assert not all(kept[i][low:high])
                    break
    everything = "\n".join(r.text for r in out.values())
    assert all(x in everything for lines in texts.values() for x in lines)
    assert out[24].copied_share == 1 and out[24].text == ""


def test_passages_around_a_common_sentence_go(spark):
    rng = random.Random(5)
    passages = [[line(rng, n) for n in (15, 25, 15)] for _ in range(20)]
    rows = [(i, f"{line(rng, 30)} {p[1]} {line(rng, 30)}", None, None) for i, p in enumerate(passages)]
    rows += [(100 * copy + i, " ".join([line(rng, 30), *p, line(rng, 30)]), None, None) for copy in (1, 2, 3) for i, p in enumerate(passages)]
    out = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [out[i].removed_words for i in range(20)] == [0] * 20
    assert [out[100 + i].removed_words for i in range(20)] == [25] * 20
    assert [out[copy + i].removed_words for copy in (200, 300) for i in range(20)] == [55] * 40


@pytest.mark.parametrize(
    ("letters", "space", "mark"),
    [("अआइईउऊकखगघ", " ", "।"), ("ابتثجحخدذر", " ", "؟"), ("天地人山川日月木水火", "", "。"), ("あいうえおかきくけこ", "", "！」"), ("กขคงจฉชซฌญ", "", " "), ("abcdefghij", " ", '."')],
)
def test_passages_within_paragraphs_of_other_scripts_go(spark, letters, space, mark):
    rng = random.Random(3)

    def spoken(n: int) -> str:
        return space.join("".join(rng.choices(letters, k=4 if space else 1)) for _ in range(n)) + mark

    passage = spoken(15) + space + spoken(15)
    rows = [(i, space.join([spoken(12), passage, spoken(12)]), None, None) for i in range(3)]
    out = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [out[i].removed_words for i in range(3)] == [0, 30, 30]
    assert all(out[i].text.replace(" ", "") == rows[i][1].replace(passage, "").replace(" ", "") for i in (1, 2))


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(60))
    looped = "\n".join(["one line that comes again and again in a single text."] * 30)
    rows = [
        (1, None, "a", None), (2, "", "a", None), (3, " \n ", "a", None), (None, long, "a", None), (4, long, "a", None),
        (4, long, "a", None), (5, long + "\nends anew", "a", None), (6, looped, None, None), (7, "\x00 é " + long, "a", None),
    ]
    out = sorted(map(tuple, drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text", "removed_words").collect()), key=str)
    assert out == sorted(
        [
            (1, None, 0), (2, "", 0), (3, " \n ", 0), (None, long, 0), (4, long, 0), (4, long, 0),
            (5, "ends anew", 60), (6, looped.split("\n")[0] + "\n", 29 * 11), (7, "\x00 é " + long, 0),
        ],
        key=str,
    )
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stored_documents_keep_their_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = documents_without_repeats(spark, small_dir)
    assert out.columns == [*docs.columns, "removed_words", "copied_share"]
    assert out.count() == docs.count()
    assert 0 < out.where("removed_words > 0").count() < docs.count() / 2
