"""Test that task code is pickled by value, so executors do not need this library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from quotemill.llm import (
    centroids,
    conversations,
    decontamination,
    embedding_dedup,
    extraction,
    language,
    multi_index,
    token_files,
    warc,
)

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = (
    "import pickle, sys; sys.modules['quotemill'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_unpickles_without_library():
    tasks = [
        centroids._run_assignment_round,
        conversations._summarise_batches,
        decontamination._scan,
        decontamination.WordHasher,
    ]
    tasks += [
        embedding_dedup._match_tree_pairs,
        extraction.ContentModel,
        language.LanguageModel,
        multi_index._search_shards,
    ]
    tasks += [centroids._emit_final_assignments, token_files._write, warc._read]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT],
        input=cloudpickle.dumps(tasks),
        check=True,
    )
