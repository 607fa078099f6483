import subprocess
import sys

from pyspark import cloudpickle

from debtdrift.llm import (
    jaccard_tiles,
    mixing,
    packing,
    pools,
    secret_candidates,
    top_k,
    toxicity,
)
from debtdrift.llm.licenses import TemplateIndex
from debtdrift.llm.neighbours import CollisionIndex
from debtdrift.llm.pii.tagger import Tagger

EXECUTOR_CODE = (
    (jaccard_tiles.sketch, jaccard_tiles.connect_candidates, jaccard_tiles.count_links),
    (
        jaccard_tiles.most_typical,
        jaccard_tiles.plausible_pairs,
        pools._mark_core_members,
    ),
    (
        toxicity.ToxicityModel,
        toxicity._count_terms,
        toxicity._iter_design_matrix_batches,
    ),
    (secret_candidates.find_candidates, secret_candidates.describe),
    (top_k._compute_score_histograms, top_k._select_top_candidates, CollisionIndex),
    (mixing.split_quotas, packing._pack_group, Tagger, TemplateIndex),
)


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['debtdrift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(EXECUTOR_CODE),
        check=True,
    )
