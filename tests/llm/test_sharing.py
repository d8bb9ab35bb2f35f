"""Test that broadcast objects work on executors without the package installed."""

import pickle
import subprocess
import sys
from types import SimpleNamespace

from casario.llm.queries import PACKING_TOKENIZER
from casario.llm.sharing import broadcast_with_code
from casario.llm.vocabularies import get_tokenizer_path
from casario.llm.word_encoder import WordEncoder

WORKER_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["casario"] = None
print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(["Hello world"]))[0].tolist())
"""


def test_broadcast_encoder_runs_without_package_installed(tmp_path):
    spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    pickled_encoder = broadcast_with_code(
        spark, WordEncoder(get_tokenizer_path(PACKING_TOKENIZER), 0)
    )
    command = [sys.executable, "-c", WORKER_SCRIPT]
    stdout = subprocess.check_output(
        command, input=pickled_encoder, cwd=tmp_path, timeout=60
    )
    assert stdout.strip() == b"[15496, 995, 0]"
