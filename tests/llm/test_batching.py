"""Check that each text's result is independent of the rest of its batch. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from debtdrift.llm.jaccard_tiles import SimilarityConfig, sketch
from debtdrift.llm.license_texts import LicenseTemplate
from debtdrift.llm.licenses import TemplateIndex
from debtdrift.llm.pii.tagger import standard_tagger
from debtdrift.llm.secret_candidates import describe, find_candidates
from debtdrift.llm.toxicity import ToxicityModel

FRAGMENTS = (
    *" \n\r\x00\x0b\x1c\x85\xa0 İßﬁ²٣😀.@",
    *(
        "free to copy and share",
        "dolt",
        "Dr. Anna Berg",
        "555 0100",
        "pwd=",
        "madeup7",
        "x" * 370,
    ),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=8).map(
    "".join
)
LICENSE_INDEX = TemplateIndex(
    [LicenseTemplate("open", "free to copy and share")], 0.8, 1e-6
)
TOXICITY_MODEL = ToxicityModel(pa.array(["dolt", "dolt:4"]), np.array([9.0, 4.0]), -1.0)
SIMILARITY = SimilarityConfig()


def sketches(texts: pa.Array) -> list:
    batches = sketch(
        [pa.record_batch({"text": texts})], SIMILARITY, ["shingles", "signature"]
    )
    return [row for batch in batches for row in batch.to_pylist()]


def secrets(texts: pa.Array) -> list:
    candidates = [[] for _ in texts]
    for row_index, text, rule, start, end in find_candidates(texts):
        candidates[row_index].append((rule, describe(text, start, end, "", {"made"})))
    return candidates


def personal_data(texts: pa.Array) -> list:
    return standard_tagger().find(texts)


@pytest.mark.parametrize(
    "work",
    [sketches, secrets, personal_data, LICENSE_INDEX.matches, TOXICITY_MODEL.scores],
)
@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_sliced_batch_results_match_single_text_results(work, texts):
    batch_results = work(pa.array(["cut off", *texts, "this too"])[1:-1])
    assert list(batch_results) == [work(pa.array([text]))[0] for text in texts]
