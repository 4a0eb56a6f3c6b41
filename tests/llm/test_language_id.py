"""Test language identification: held-out accuracy and handling of ambiguous texts."""

import pytest
import zstandard
from pytest import approx

from tests.llm.corpora import (
    LANGUAGES,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from wattfold.llm.language_id import (
    PASSAGE_CHARS,
    identify_language,
    learn_dictionaries,
)
from wattfold.llm.queries import compression_language_id, read_documents

TRAINING_DOCS = [
    (n, generate_prose(n, 200, lang), lang) for lang in LANGUAGES for n in range(40)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return learn_dictionaries(make_documents(spark, TRAINING_DOCS))


@pytest.fixture
def verdicts(spark):
    def predict(dictionaries, *texts, **options):
        prediction = identify_language(spark, dictionaries, "text", **options)
        return [
            tuple(row[0])
            for row in make_documents(spark, texts, 1).select(prediction).collect()
        ]

    return predict


def test_identifies_short_uppercase_and_long_texts(dictionaries, verdicts):
    texts = (
        generate_prose(100, 8),
        generate_prose(101, 50).upper(),
        generate_prose(102, 60_000, "xb"),
        generate_prose(103, 300) + generate_prose(104, 9000, "xb"),
    )
    actual = verdicts(dictionaries, *texts)
    assert [(lang, accepted) for lang, _, accepted in actual] == [
        ("xa", True),
        ("xa", True),
        ("xb", True),
        ("xb", True),
    ]
    assert all(0 < margin < 1 for _, margin, _ in actual)


def test_returns_undetermined_without_letters_or_dictionaries(dictionaries, verdicts):
    assert (
        verdicts(dictionaries, None, "", " 12 !? 🙂") + verdicts({}, "words")
        == [("und", 0, False)] * 4
    )
    assert verdicts(dictionaries) == []


def test_low_margin_predictions_are_returned_but_not_accepted(dictionaries, verdicts):
    mixed = generate_prose(100, 300) + generate_prose(101, 230, "xb")
    unknown = "Это выдуманный текст на третьем языке."
    assert all(
        lang in LANGUAGES and not accepted
        for lang, _, accepted in verdicts(dictionaries, mixed, unknown, min_margin=0.1)
    )
    assert verdicts(
        {"first": dictionaries["xa"], "twin": dictionaries["xa"]}, generate_prose(1)
    ) == [("first", 0, False)]


def test_single_language_is_compared_to_no_dictionary_baseline(dictionaries, verdicts):
    actual = verdicts(
        {"xa": dictionaries["xa"]},
        generate_prose(100),
        "Это выдуманный текст на третьем языке.",
    )
    assert [accepted for _, _, accepted in actual] == [True, False]


def test_sample_is_unaffected_by_duplicates_nulls_and_partitioning(spark, dictionaries):
    rows = [
        *TRAINING_DOCS,
        *[TRAINING_DOCS[0]] * 100,
        (None, None, "xa"),
        (1, "12 34", "xc"),
        (2, generate_prose(500), None),
    ]
    assert (
        learn_dictionaries(
            with_conflicting_columns(
                make_documents(spark, rows), "passage", "draw"
            ).repartition(5)
        )
        == dictionaries
    )
    assert learn_dictionaries(make_documents(spark, [])) == {}


def test_sample_size_is_capped_per_label_and_in_total(spark):
    docs = make_documents(spark, TRAINING_DOCS)
    samples = learn_dictionaries(docs, passages=3).values()
    assert len(samples) == 2 and all(
        len(sample.decode()) <= 3 * (PASSAGE_CHARS + 1) for sample in samples
    )
    assert len(
        b"".join(learn_dictionaries(docs, total_passages=9).values()).decode()
    ) <= 9 * (PASSAGE_CHARS + 1)


def test_training_drops_noisy_and_alias_labels_but_keeps_rare_language(
    spark, dictionaries
):
    noisy_rows = [(n, generate_prose(1000 + n, 60), f"stray {n}") for n in range(300)]
    alias_rows = [(n, generate_prose(2000 + n, 200), "XA") for n in range(35)]
    rare_row = (
        0,
        generate_prose(3000, 200)
        .lower()
        .translate({code: code + 975 for code in range(ord("a"), ord("z"))}),
        "xc",
    )
    learned = learn_dictionaries(
        make_documents(spark, [*TRAINING_DOCS, *noisy_rows, *alias_rows, rare_row])
    )
    assert learned == dictionaries | {"xc": learned["xc"]}


def test_predictions_and_margins_match_compressing_each_chunk_independently(
    dictionaries, verdicts
):
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    max_dict_size = max(map(len, dictionaries.values()))
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=2048, dict_size=max_dict_size, **frame_options
    )

    def compressed_size(data, sample):
        dictionary = sample and zstandard.ZstdCompressionDict(
            sample, zstandard.DICT_TYPE_RAWCONTENT
        )
        frame = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress(data[:2048])
        return len(frame) + (compressed_size(data[2048:], sample) if data[2048:] else 0)

    def brute_force_predict(text):
        data = text.lower().encode()
        sizes = {
            lang: compressed_size(data, sample) for lang, sample in dictionaries.items()
        }
        lang, (best, second_best) = min(sizes, key=sizes.get), sorted(sizes.values())
        margin = max(1 - best / min(second_best, compressed_size(data, None)), 0)
        return lang, approx(margin), margin >= 0.01

    texts = [
        generate_prose(100 + n, 20 * n) + generate_prose(200 + n, 600 - 20 * n, "xb")
        for n in range(31)
    ] + ["Выдуманный текст."]
    actual = verdicts(dictionaries, *texts)
    assert actual == list(map(brute_force_predict, texts)) and {
        accepted for *_, accepted in actual
    } == {True, False}


def test_held_out_accuracy(spark, sample):
    held_out = (
        compression_language_id(spark, sample)
        .where("held_out")
        .join(read_documents(spark, sample), "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out.collect()]
    assert sum(is_correct) > 0.97 * len(is_correct) > 0
