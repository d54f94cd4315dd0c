"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of A - sI has the eigenvalue 1 where A's exceeds the shift s
and -1 where it is less, so half of it plus the identity projects on the upper
part of the spectrum. Both parts are invariant: A splits into two smaller
matrices, and so on until each has one row. Polar factors come from the
dynamically weighted Halley iteration (QDWH), which needs at most seven QR
decompositions however close s is to an eigenvalue.
"""

from __future__ import annotations

import numpy as np

#: Rounding error of one operation.
EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the symmetric matrix ``a``."""
    n = len(a)
    x, least = a / np.linalg.norm(a), EPS
    for _ in range(9):
        # The weights that raise the least singular value most.
        d = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        ortho, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        after = q / r * x + (p - q / r) / np.sqrt(r) * ortho[:n] @ ortho[n:].T
        after = (after + after.T) / 2
        moved, x = np.linalg.norm(after - x), after
        least = min(1.0, least * (p + q * least**2) / (1 + r * least**2))
        if moved < np.cbrt(EPS) and 1 - least < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, shift: float, rng: np.random.Generator) -> tuple[np.ndarray, int, float]:
    """An orthogonal matrix whose first columns span the eigenvectors above
    ``shift``, their number, and the size of what couples the two parts."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    above = int(round(np.trace(projector)))
    if not 0 < above < n:
        return np.eye(n), above, np.inf
    basis = projector @ rng.standard_normal((n, above))
    for _ in range(2):
        basis = projector @ np.linalg.qr(basis)[0]
    basis = np.linalg.qr(basis, mode="complete")[0]
    return basis, above, float(np.linalg.norm(basis[:, above:].T @ a @ basis[:, :above]))


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of the symmetric matrix ``a``, falling, and the unit
    eigenvectors as columns. Within an eigenspace of several dimensions any
    orthonormal basis may come out, the same one on each call."""
    a = np.asarray(a, dtype=np.float64)
    rng, whole = np.random.default_rng(0), np.linalg.norm(a)
    vectors = np.eye(len(a))
    parts = [(0, len(a))]
    while parts:
        start, end = parts.pop()
        own = vectors[:, start:end]
        part = own.T @ a @ own
        part = (part + part.T) / 2
        spread = np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) if end > start else 0.0
        if end - start < 2 or spread <= 4 * EPS * whole:
            continue
        # The mean of the eigenvalues always lies between them; a shift that
        # hits an eigenvalue couples the parts, so others are tried as well.
        inner = np.sort(np.diag(part))
        shifts = [np.median(inner), np.trace(part) / len(part)]
        shifts += [shifts[1] + f * spread / len(part) for f in (0.1, -0.1, 0.37, -0.37)]
        best = (np.eye(len(part)), 0, np.inf)
        for shift in shifts:
            best = min(best, _split(part, shift, rng), key=lambda x: x[2])
            if best[2] <= 20 * EPS * whole:
                break
        basis, above, coupling = best
        if np.isfinite(coupling):
            vectors[:, start:end] = own @ basis
            parts += [(start, start + above), (start + above, end)]
    vectors = np.linalg.qr(vectors)[0]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
