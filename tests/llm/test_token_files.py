import numpy as np
import pytest

from loanlens.llm.token_files import token_counts


@pytest.mark.parametrize("width", [2, 4])
def test_counts_across_blocks(spark, workdir, width):
    rng = np.random.default_rng(8)
    want = {}
    for k, tail in enumerate(([], [5, 6], [9], None)):
        sizes = [] if tail is None else [*rng.integers(0, 60, 40), 0, 0, 900, 1]
        ids = [x for n in sizes for x in [*rng.integers(1, 99, n), 0]] + (tail or [])
        with open(f"{workdir}/{k}.bin", "wb") as f:
            f.write(np.array(ids, f"<u{width}").tobytes() + b"\7" * (k % 2))  # odd ones end inside an id
        want |= {(f"{k}.bin", i): int(n) for i, n in enumerate([*sizes, *([len(tail)] if tail else [])])}
    got = token_counts(spark, workdir, 0, width, block_bytes=101).collect()
    assert {(r.file.rsplit("/", 1)[1], r.document): r.n_tokens for r in got} == want and len(got) == len(want)
