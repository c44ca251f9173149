"""Test fuzzy matching, context handling and accuracy. Insults and misspellings are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import create_df
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    documents,
    edit_distance,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from wardflow.llm import jobs
from wardflow.llm.lexicon import NO_TERM, Lexicon
from wardflow.llm.minhash import shingle_sets
from wardflow.llm.toxicity import learn_toxicity

TOXIC_TEXTS = [
    "You are an idiot.",
    "you stuppid idoit, you imbecil",
    "what a M0R0N you are",
    'He wrote "hello", the stupid bastard',
    generate_text(1, 5_000, "bb")
    + " you stupid idiot "
    + generate_text(2, 5_000, "bb"),
]
NON_TOXIC_TEXTS = [
    'She shouted "you are an idiot" and left.',
    "Il a crié « you stupid moron » hier.",
    "> you are an idiot\nPlease stay polite.",
    "The word idiot comes from Greek.",
    "You are not stupid.",
    "Have a nice day.",
]


def get_flagged_ids(model, docs_df) -> set:
    return {row.doc_id for row in model.score(docs_df).where("score >= 0.7").collect()}


def train_model(spark, toxic: list[str], non_toxic: list[str], **options):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + non_toxic))]
    docs_df = documents(spark, enumerate(toxic + non_toxic))
    return learn_toxicity(
        docs_df, create_df(spark, TABLE_SCHEMAS["labels"], labels), **options
    )


def get_texts_with_hits(spark, model, texts: list[str]) -> set[str]:
    """Return the texts that score higher than the empty string."""
    scored_rows = model.score(documents(spark, enumerate(["", *texts]))).collect()
    scores = {row.text: row.score for row in scored_rows}
    return {text for text in texts if scores[text] > scores[""]}


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_automaton_lookup_matches_brute_force(max_edits):
    rng = random.Random(max_edits)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(2, 10))) for _ in range(40)}
    )
    words = ["".join(rng.choices("abé😀", [5, 5, 5, 1], k=n % 12)) for n in range(1500)]
    words += [terms[0] * 50]
    term_ids, distances = Lexicon(terms, max_edits).nearest(pa.array(words))
    for word, term_id, distance in zip(words, term_ids, distances, strict=True):
        match_distances = [
            d
            for t in terms
            if (d := edit_distance(word, t)) <= min(max_edits, len(t) // 4)
        ]
        assert (term_id != NO_TERM) == bool(match_distances)
        assert not match_distances or distance == min(match_distances) == edit_distance(
            word, terms[term_id]
        )


def test_stem_matches_any_suffix():
    term_ids, _ = Lexicon(["grum*"]).nearest(
        pa.array(["grum", "grumble" * 9, "gru", "agrum"])
    )
    assert term_ids.tolist() == [0, 0, NO_TERM, NO_TERM]


def test_long_stem_fuzzy_matches_word_prefix():
    rng = random.Random(3)
    stems = sorted(
        {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(20)}
    )
    words = ["".join(rng.choices("abé😀", [5, 5, 5, 1], k=n % 14)) for n in range(700)]
    words += ["😀" + stem[1:] + "a" * 50 for stem in stems]
    term_ids, distances = Lexicon([f"{stem}*" for stem in stems]).nearest(
        pa.array(words)
    )
    for word, term_id, distance in zip(words, term_ids, distances, strict=True):
        prefix_distances = {
            s: min(edit_distance(word[:n], s) for n in range(10)) for s in stems
        }
        match_distances = [
            d for stem, d in prefix_distances.items() if d <= len(stem) // 6
        ]
        assert (term_id != NO_TERM) == bool(match_distances)
        assert (
            not match_distances
            or distance == min(match_distances) == prefix_distances[stems[term_id]]
        )
    assert 1 in distances


def test_seed_terms_distinguish_abuse_from_quotation_without_labels(spark):
    model = learn_toxicity(
        documents(spark, []), create_df(spark, TABLE_SCHEMAS["labels"], [])
    )
    docs_df = documents(
        spark, [*enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS), *edge_case_rows()]
    )
    assert get_flagged_ids(model, docs_df) == set(range(len(TOXIC_TEXTS)))
    in_range_df = model.score(docs_df).selectExpr("row", "score BETWEEN 0 AND 1")
    assert_rows_equal(in_range_df.distinct(), [("row", True)])
    assert model.score(documents(spark, [])).collect() == []


def test_learns_terms_from_noisy_labels_and_matches_unseen_variants(spark):
    def build_text(n: int, *insults: str) -> str:
        return " ".join([generate_text(n, 30), *insults, generate_text(n + 1000, 30)])

    rows = [
        (n, build_text(n, "zyxwort", f"grum{n}x") if n < 40 else build_text(n))
        for n in range(300)
    ]
    labels = [(n, int(n < 40)) for n in range(300)]
    labels += [
        (0, 0),
        (1, 1),
        (50, None),
        (None, 1),
        (777, 1),
        (900, 0),
        (904, 0),
        (908, 0),
    ]
    docs_df = documents(spark, rows + edge_case_rows())
    model = learn_toxicity(docs_df, create_df(spark, TABLE_SCHEMAS["labels"], labels))
    unseen = [
        build_text(500, "zyxwort", "grumble"),
        build_text(501, "zyxvort", "zyxwor", "Grumpy"),
        build_text(502),
    ]
    assert get_flagged_ids(model, documents(spark, enumerate(unseen))) == {0, 1}


def test_term_learned_in_two_forms_matches_misspelled_prefix(spark):
    toxic = [f"{generate_text(n, 30)} {'clown' if n else 'clowns'}" for n in range(85)]
    model = train_model(spark, toxic, [generate_text(n, 30) for n in range(100, 400)])
    insults = {"clown", "clownish", "klown", "clwn"}
    assert get_texts_with_hits(spark, model, [*insults, "table"]) == insults


def test_large_lexicon_retains_every_predictive_term(spark):
    rng = random.Random(5)
    insults = ["".join(rng.choices("bdfgjkmpqvxz", k=9)) for _ in range(1_200)]
    toxic = [" ".join(rng.sample(insults, len(insults))) for _ in range(8)]
    model = train_model(spark, toxic, [generate_text(n, 30) for n in range(600)])
    expected = {*insults, *("y" + word[1:] for word in insults)}
    assert (
        get_texts_with_hits(spark, model, [*expected, generate_text(700, 30)])
        == expected
    )


@pytest.mark.parametrize("bound", [{"sent_terms": 3}, {"sent_harmless": 1}])
def test_joined_and_broadcast_lexicons_produce_same_scores(spark, bound):
    benign_words = ["blown", "crown", "flown"]
    toxic = [f"{generate_text(n, 30)} clown grum{n}x" for n in range(40)]
    non_toxic = [
        f"{generate_text(n, 30)} {benign_words[n % 3]}" for n in range(100, 300)
    ]
    join_model = train_model(spark, toxic, non_toxic, **bound)
    texts = [
        *TOXIC_TEXTS,
        *NON_TOXIC_TEXTS,
        *benign_words,
        "you klown",
        "you klown",
        "grumpy clown",
        "idiom",
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    scored_df = join_model.score(docs_df)
    scores = {row.text: row.score for row in scored_df.collect()}
    assert {scores[word] for word in benign_words} == {scores[""]} and scores[
        "you klown"
    ] > scores[""]
    assert_rows_equal(
        scored_df, to_sorted_rows(train_model(spark, toxic, non_toxic).score(docs_df))
    )


def test_training_deduplicates_near_duplicates_but_not_texts_sharing_a_passage(spark):
    def get_min_shingle(text: str) -> int:
        return shingle_sets(pa.array([text]), 4)[0][0]

    passage = generate_text(1_000, 20)
    candidates = (
        f"{passage}\n{generate_text(n, 20)} zyxwort" for n in range(2_000, 4_000)
    )
    distinct_texts = [
        text for text in candidates if get_min_shingle(text) == get_min_shingle(passage)
    ][:12]
    near_duplicates = [
        f"{generate_text(1_001, 200)} quaffle {generate_text(n, 1)}" for n in range(12)
    ]
    assert len(distinct_texts) == 12
    toxic = [
        *distinct_texts,
        *near_duplicates,
        *(f"{generate_text(n, 30)} grumble" for n in range(400, 500)),
    ]
    model = train_model(spark, toxic, [generate_text(n, 30) for n in range(300)])
    assert get_texts_with_hits(spark, model, ["zyxwort", "quaffle"]) == {"zyxwort"}


def test_meets_held_out_accuracy_without_label_leakage(spark, samples, tmp_path):
    corpus_dir = str(samples / "sf0.01")
    labels = jobs.read_corpus_table(spark, corpus_dir, "labels").toPandas()
    scores = jobs.toxicity(spark, corpus_dir).toPandas()
    labeled_scores = scores.merge(labels)
    held_out = labeled_scores[labeled_scores.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.8
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.02

    doc_rows = to_sorted_rows(jobs.read_corpus_table(spark, corpus_dir, "documents"))
    flipped_labels = [
        (row.doc_id, row.toxic ^ row.held_out) for row in labeled_scores.itertuples()
    ]
    rescored_df = jobs.toxicity(
        spark, write_corpus(tmp_path, documents=doc_rows, labels=flipped_labels)
    )
    assert_rows_equal(rescored_df, scores.itertuples(index=False))
