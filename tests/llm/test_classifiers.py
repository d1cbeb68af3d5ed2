"""Tests for the toxicity, language and licence classifiers on held-out data."""

import random

import pyarrow as pa
import pytest

from rostra.llm.language import filter_by_language, train_language_model
from rostra.llm.licences import train_licence_model
from rostra.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Fictional insults and group names.
INSULTS = ["blorg", "snarf", "gribble"]
GROUPS = ["zorbans", "quellites", "vexians"]


def values(spark, texts, column):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [row[1] for row in sorted(docs_df.select("doc_id", column).collect())]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_toxicity_model_learns_term_interactions_that_linear_model_misses(spark):
    """Each insult is toxic only when paired with its matching group, so no single term is predictive."""
    rng = random.Random(2)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(1800)]
    texts = [
        f"{generate_text(rng, 5)} {INSULTS[insult].title()}, {generate_text(rng, 4)} “{GROUPS[group]}”!"
        for insult, group in pairs
    ]
    toxic_labels = [int(insult == group) for insult, group in pairs]

    def compute_accuracy(rank):
        docs_df = documents(spark, enumerate(texts))
        labels_df = labels(spark, enumerate(toxic_labels[:1500]))
        scores = train_toxicity(docs_df, labels_df, rank=rank).probabilities(
            pa.array(texts[1500:])
        )
        return (
            sum(
                (score >= 0.7) == label
                for score, label in zip(scores.to_pylist(), toxic_labels[1500:])
            )
            / 300
        )

    assert compute_accuracy(rank=8) > 0.97 and compute_accuracy(rank=0) < 0.75


def test_drop_toxic_detects_single_insult_at_end_of_long_text(spark):
    rng = random.Random(2)
    rows = [
        (n, f"{generate_text(rng, 40)} {rng.choice(INSULTS) * (n % 8 == 0)}")
        for n in range(1200)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(1200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    train_df = documents(spark, [*rows, rows[0], (None, None)])
    model = train_toxicity(train_df, labels(spark, label_rows), examples_per_class=600)

    long_text = generate_text(rng, 100_000)
    docs_df = with_conflicting_columns(
        documents(
            spark, enumerate([f"{long_text} SNARF.", long_text, *EDGE_CASE_TEXTS])
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(index_by_id(filtered_df)) == list(range(1, len(EDGE_CASE_TEXTS) + 2))


def test_toxicity_score_is_neutral_without_labels(spark):
    model = train_toxicity(documents(spark, [(1, "text")]), labels(spark, []))
    assert values(spark, ["text", None], model.score("text")) == [0.5, 0.5]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(6)
    languages = rng.choices(list(SYLLABLES), weights=[8, 1, 1], k=600)
    rows = [
        (n, generate_text(rng, rng.randint(3, 200), language), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "ka ki", "north"),
        (-1, "unlabelled"),
        (-2, "123", "digits"),
    ]
    return train_language_model(
        documents(spark, rows), examples_per_language=200, landmarks=60
    )


def test_identifies_language_of_held_out_texts(spark, language_model):
    rng = random.Random(7)
    languages = rng.choices(list(SYLLABLES), k=300)
    texts = [
        generate_text(rng, rng.randint(4, 600), language).upper()
        for language in languages
    ]
    predictions = values(spark, texts, language_model.identify("text"))
    assert [row.language for row in predictions] == languages
    assert all(0.3 < row.score <= 1 for row in predictions)


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    rng = random.Random(7)
    mixed_language_text = (
        f"{generate_text(rng, 50_000, 'north')} {generate_text(rng, 150_000, 'south')}"
    )
    texts = [mixed_language_text, None, "", "12 + 3 😀", "Это текст на другом языке."]
    predictions = values(spark, texts, language_model.identify("text"))
    assert predictions[0].language == "south"
    assert [tuple(row) for row in predictions[1:4]] == [("und", 0)] * 3
    assert predictions[4].language in SYLLABLES and predictions[4].score < 0.2
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert (
        filter_by_language(docs_df, language_model).collect()
        == docs_df.limit(1).collect()
    )
    assert filter_by_language(docs_df, language_model, languages=["west"]).isEmpty()


def test_prediction_is_independent_of_other_rows_in_batch(language_model):
    texts = ["ka ki", "la mo the", "er"]
    batch_scores = (
        language_model.predictions(pa.array(texts)).field("score").to_pylist()
    )
    single_row_scores = [
        language_model.predictions(pa.array([text]))[0]["score"].as_py()
        for text in texts
    ]
    assert batch_scores == pytest.approx(single_row_scores, abs=1e-5)


def test_language_is_undetermined_without_training_examples(spark):
    model = train_language_model(documents(spark, [(1, "unlabelled")]))
    assert values(spark, ["text", None], model.identify("text")) == [("und", 0)] * 2


@pytest.fixture(scope="module", params=[0, 300])
def licence_model(spark, request):
    rng = random.Random(7)
    texts = [
        f"{generate_text(rng, 30)} of the {generate_text(rng, 9)} is a."
        for _ in range(request.param)
    ]
    return train_licence_model(documents(spark, enumerate(texts)))


# Synthetic notices and their expected licence families. Most wordings are not in the training data.
LICENSE_NOTICES = {
    "Our tools are provided under the MIT license, so enjoy.": ["MIT"],
    "// Licensed under the Apache License,\n// Version 2.0 (the 'License');": [
        "Apache"
    ],
    "Everything here falls under the GNU General Public License, version 2 or later.": [
        "GPL"
    ],
    "This library is covered by the GNU Lesser General Public License.": ["LGPL"],
    "# SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL"],
    "Photos are shared under CC BY-NC-SA 3.0.": ["CC-BY-NC"],
    "LICENSED UNDER CC BY 4.0": ["CC-BY"],
    "© 2031 Example Corp. All Rights Reserved.": ["proprietary"],
    "Licensed under the Frobnitz Community License, Version 1.3.": ["unknown"],
    "SPDX-License-Identifier: Frobnitz": ["unknown"],
    "My cousin got into MIT, and then lost his fishing license.": [],
    "The Apache are a people of North America.": [],
}


def test_classifies_notices_by_licence_family(spark, licence_model):
    families = values(
        spark,
        [*LICENSE_NOTICES, *EDGE_CASE_TEXTS],
        licence_model.scan("text")["family"],
    )
    assert dict(
        zip([*LICENSE_NOTICES, *EDGE_CASE_TEXTS], families)
    ) == LICENSE_NOTICES | dict.fromkeys(EDGE_CASE_TEXTS, [])


def test_span_offsets_locate_notices_in_long_text(spark, licence_model):
    rng = random.Random(8)
    notices = [
        "Released under the MIT License.",
        "All rights reserved.",
        "All rights reserved.",
    ]
    filler = "".join(f"İ{generate_text(rng, 50, 'north')}.\n" for _ in range(2000))
    text = filler + f"\n{filler}".join(notices)
    spans = values(spark, ["é", text], licence_model.scan("text"))[1]
    assert [text[span.start : span.end] for span in spans] == notices
