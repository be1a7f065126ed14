import hashlib
import math
import random
import struct
from decimal import Decimal

import pytest

from fleet_health.llm.vector_codes import codebooks_digest, hilbert_keys, vector_codes, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int, code string, mark long, part int"


def brute_force(rows, n_parts, n_entries, rounds):
    """Plain integer k-means for every part, over lists."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // n_parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in kept[:n_entries]] for p in range(n_parts)]
    best = lambda v, p: min(range(len(books[p])), key=lambda e: (distance(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        chosen = [[best(v, p) for _, v, _ in kept] for p in range(n_parts)]
        for p in range(n_parts):
            for e in range(len(books[p])):
                mine = [cut(v, p) for (_, v, _), c in zip(kept, chosen[p]) if c == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    codes = [(i, label, "".join(f"{best(v, p):02x}" for p in range(n_parts)), sum(distance(cut(v, p), books[p][best(v, p)]) for p in range(n_parts))) for i, v, label in kept]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(codes, key=str), digest


def found(spark, rows, **options):
    codes, books = vector_codes(spark.createDataFrame([(*row, "x", 7, 8) for row in rows], SCHEMA), **options)
    return sorted(((r.vec_id, r.label, r.code, r.error if r.error is None else int(r.error)) for r in codes.collect()), key=str), codebooks_digest(books)


@pytest.mark.parametrize("spread", [0.3, 100_000.0])
def test_codes_match_plain_k_means(spark, spread):
    draw = random.Random(5)
    centres = [[draw.uniform(-spread, spread) for _ in range(8)] for _ in range(5)]
    # Single-precision values, as the table holds them.
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    rows = [(i, [single(x + draw.gauss(0, spread / 9)) for x in draw.choice(centres)], draw.choice([None, 1, 2])) for i in range(400)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(100)]
    rows += [(2000, None, 1), (2001, [1.0, None, *[0.0] * 6], 1), (2002, [math.nan, *[0.0] * 7], 2), (2003, [math.inf, *[0.0] * 7], 2)]
    assert found(spark, rows, n_parts=4, n_entries=6, rounds=3, rows_per_block=16) == brute_force(rows, 4, 6, 3)


def test_odd_vectors_stay_without_a_code(spark):
    rows = [(1, [0.5, 0.25], 1), (1, [0.5, 0.25], 1), (2, [1e20, 0.0], 1), (3, [], None), (4, [1.0], 1), (5, [1.0, 2.0, 3.0, 4.0], 1)]
    codes, _ = found(spark, rows, n_parts=2, n_entries=1, rounds=1)
    assert codes == [(1, 1, "0000", 0), (1, 1, "0000", 0), (2, 1, None, None), (3, None, None, None), (4, 1, None, None), (5, 1, None, None)]


def test_no_vectors(spark):
    assert found(spark, []) == ([], hashlib.sha256(b"").hexdigest())
    assert found(spark, [(1, None, 1)])[0] == []


def test_errors_add_up_by_label(spark):
    codes = spark.createDataFrame([(1, None, Decimal(5)), (2, None, Decimal(6)), (3, 1, Decimal(7))], "vec_id long, label int, error decimal(38,0)")
    assert sorted((r.vec_id, int(r.label_error)) for r in with_label_error(codes).collect()) == [(1, 11), (2, 11), (3, 7)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    import numpy as np

    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
