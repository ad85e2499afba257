"""Models whose words can't be encoded apart, trained on text made up for the tests."""

import io
import os
import random

import pytest
import sentencepiece

from fieldflow.llm import sentencepieces

WORDS = ["the", "river", "stone", "of", "walks", "slowly", "and", "Éclair", "town", "rising", "42", "it's"]


@pytest.mark.parametrize("options", [{}, {"add_dummy_prefix": False}, {"byte_fallback": True},
                                     {"model_type": "bpe"}, {"split_by_whitespace": False}])
def test_models_with_default_spaces(spark, tmp_path, options):
    draw = random.Random(1)
    lines = [" ".join(draw.choices(WORDS, k=12)) for _ in range(500)]
    content = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_writer=content, vocab_size=330 if "byte_fallback" in options else 70,
        hard_vocab_limit=False, minloglevel=2, **options)
    path = tmp_path / "small.model"
    path.write_bytes(content.getvalue())
    original = sentencepiece.SentencePieceProcessor(model_proto=content.getvalue())
    texts = [None, "", "  ", lines[0], "  the  river \n\n walks  ", "the <s> stone </s> 日本 town",
             "the▁ river ▁stone▁▁ of", *lines[1:40]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in sentencepieces.encode_and_decode(frame, str(path), with_ids=True).collect()}
    for k, text in enumerate(texts):
        assert found[k].ids == original.encode(text or "")
    assert found[3].round_trip and not found[4].round_trip


def test_markers_in_texts_are_encoded_as_by_the_original(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["a river▁ stone", "▁", " ▁ town▁▁walks", "a river stone", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.ids for r in sentencepieces.encode_and_decode(frame, path, with_ids=True).collect()}
    assert found == {k: original.encode(text) for k, text in enumerate(texts)}
