import random

import numpy as np
import pytest

from cardiolens.llm.token_files import document_tokens

END = 9


def write(folder, name, ids, width=2):
    (folder / name).write_bytes(np.array(ids, f"<u{width}").tobytes())


@pytest.fixture(params=[90, 1 << 20])
def ranges(spark, request):
    """Files are dealt out in ranges of some bytes."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def read(spark, folder, end=END, **options):
    found = document_tokens(spark, str(folder), end, **options).collect()
    return sorted((r.file.rsplit("/", 1)[1], r.document, r.start, r.n_tokens) for r in found)


@pytest.mark.parametrize("width, end", [(1, 9), (2, 0), (2, 50256), (4, 0)])
def test_lengths_across_ranges(spark, tmp_path, ranges, width, end):
    """Ids are rich in the separator's bytes, so that these also stand across ids."""
    others = [i for i in (0, 1, 9, 80, 196, 256, 257, 2304, 20676, 65280) if i != end and i < 256 ** width]
    rng, want = random.Random(0), []
    for name in "abc":
        ids = []
        for document in range(12):
            n = rng.choice([0, 1, 7, 8, 9, 40])
            want.append((name, document, len(ids), n))
            ids += [*rng.choices(others, k=n), end]
        write(tmp_path, name, ids, width)
    assert read(spark, tmp_path, end, width=width, block_bytes=1) == want


def test_open_end_and_empty_file(spark, tmp_path, ranges):
    write(tmp_path, "a", [1, 2, END, 3])
    write(tmp_path, "b", [])
    write(tmp_path, "c", [4, 5, 6])
    assert read(spark, tmp_path) == [("a", 0, 0, 2), ("a", 1, 3, 1), ("c", 0, 0, 3)]


def test_broken_length_is_an_error(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"\1\0\2")
    with pytest.raises(Exception, match="multiple"):
        read(spark, tmp_path)
