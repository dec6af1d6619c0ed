"""Memory tests on a 10 MB text. Each job runs in a fresh process to isolate its peak usage."""

import sys
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest

from halfstar.llm.piece_encoding import PieceCodec
from halfstar.llm.tables import PIECE_MODEL, get_tokenizer_path
from halfstar.llm.text_statistics import count_texts, profile_texts
from tests.llm.texts import make_prose


def get_peak_memory_mb():
    status = dict(
        line.split(":") for line in Path("/proc/self/status").read_text().splitlines()
    )
    return int(status["VmHWM"].split()[0]) / 1_024


def extra_megabytes(job):
    codec = PieceCodec(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    codec.encode(["warm up"])
    text = "  ".join(make_prose(2_000, seed % 500) for seed in range(740))
    assert len(text.encode()) > 10**7
    baseline_mb = get_peak_memory_mb()
    if job == "pieces":
        assert codec.decode(codec.encode([text])) == [text]
    else:
        (stats,) = {"counts": count_texts, "profile": profile_texts}[job](
            pa.array([text])
        )
        assert stats.n_words == 740 * 2_000
    return get_peak_memory_mb() - baseline_mb


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak from /proc")
def test_10_mb_text_increases_peak_memory_by_under_200_mb():
    with ProcessPoolExecutor(3, get_context("spawn"), max_tasks_per_child=1) as pool:
        peak_increases_mb = list(
            pool.map(extra_megabytes, ["counts", "profile", "pieces"])
        )
    assert max(peak_increases_mb) < 200
