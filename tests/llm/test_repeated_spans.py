import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.llm import queries
from footfall.llm.repeated_spans import (
    SpanRules,
    remove_repeated_spans,
    sentence_bounds,
)
from footfall.llm.words import split_on_whitespace
from tests.llm.samples import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_repeated_spans(texts, rules=SpanRules()):
    """Scan the texts in order and remove each span whose word sequence has already been seen."""
    seen, cleaned = set(), []
    for text in texts:
        words = list(re.finditer("[^ \t-\r]+", text))
        offsets = [word.start() for word in words] + [len(text)]
        bounds = sentence_bounds(
            split_on_whitespace(pa.array([text])), rules.max_sentence_words
        ).tolist()
        removed = set()
        for i, span_start in enumerate(bounds):
            span_end = next(
                (
                    end
                    for end in bounds[i + rules.min_sentences :]
                    if end - span_start >= rules.min_words
                ),
                None,
            )
            if span_end is not None:
                span = tuple(word[0] for word in words[span_start:span_end])
                removed.update(
                    range(offsets[span_start], offsets[span_end])
                    if span in seen
                    else ()
                )
                seen.add(span)
        cleaned.append(
            "".join(
                character
                for offset, character in enumerate(text)
                if offset not in removed
            )
        )
    return cleaned


def test_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    expected = dict(
        zip(
            docs["doc_id"].to_pylist(),
            brute_force_repeated_spans(docs["text"].to_pylist()),
        )
    )
    assert (
        collect_by_id(queries.documents_without_repeats(spark, small_dir), "text")
        == expected
    )


def test_removes_only_later_occurrences_of_three_sentence_spans(spark):
    texts = [
        "Un. Dós! Trés? Four.",
        "Zéro. Un.  Dós!\nTrés? Five.",
        "Un. Dós! Six.",
        "A. B. C. x. A. B. C.",
    ]
    result = remove_repeated_spans(
        make_documents(spark, texts), SpanRules(min_sentences=3, min_words=1)
    )
    assert collect_by_id(result, "text", "repeated_spans", "removed_chars") == {
        0: (texts[0], 0, 0),
        1: ("Zéro. Five.", 1, 16),
        2: (texts[2], 0, 0),
        3: ("A. B. C. x. ", 1, 8),
    }


def test_detects_repeated_51_word_passage_at_any_offset(spark):
    rng, texts = random.Random(1), []
    for i in range(300):
        passage = generate_text(f"passage {i}", 51).replace(".", "." if i % 2 else "")
        texts += [
            f"{generate_text((i, copy).__repr__(), rng.randint(0, 30))} {passage} {copy}x y"
            for copy in range(2)
        ]
    span_counts = collect_by_id(
        remove_repeated_spans(make_documents(spark, texts)), "repeated_spans"
    )
    assert [span_counts[i] > 0 for i in range(600)] == [False, True] * 300


def test_high_frequency_passage_is_kept_once(spark, as_if_huge):
    texts = [
        f"{generate_text(i, 10)}\n{generate_text('notice', 24)}" for i in range(200)
    ]
    assert collect_by_id(
        remove_repeated_spans(make_documents(spark, texts)), "text"
    ) == dict(enumerate(brute_force_repeated_spans(texts)))


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    result = remove_repeated_spans(docs)
    assert result.count() == 8 and collect_by_id(result, "text") == collect_by_id(
        docs, "text"
    )
    assert_extra_columns_preserved(result)
    docs_with_null_id = make_documents(
        spark, [(None, generate_text(1)), (7, generate_text(1))]
    )
    assert collect_by_id(remove_repeated_spans(docs_with_null_id), "text")[
        7
    ] == generate_text(1)
    assert remove_repeated_spans(docs.limit(0)).count() == 0
