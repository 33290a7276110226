"""Per-task solver for `graphs.propagate`: computes the fixed point within one bounded block of a graph."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum residual, relative to the solution.
TOLERANCE = 1e-13
# After this many steps without converging, fall back to a more expensive GMRES cycle.
_MAX_FIXED_POINT_STEPS = 8192
# Limits on one block's Krylov basis: total array elements and number of search directions.
_BASIS_SIZE, _MAX_DIRECTIONS = 2**24, 512


def relax_block(rows: pa.Table) -> pa.Table:
    """Compute new values and residual flow from a block's nodes (`inflow`, `value`) and edges (`target`, `weight`)."""
    is_edge = rows["weight"].is_valid()
    nodes = rows.filter(pc.invert(is_edge))
    edges = rows.filter(is_edge)
    sources, targets = (
        np.asarray(pc.index_in(edges[col], nodes["node"]).fill_null(-1))
        for col in ("node", "target")
    )
    weights = np.asarray(edges["weight"])
    is_internal = targets >= 0
    internal_edges = sources[is_internal], targets[is_internal], weights[is_internal]

    def matvec(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            internal_edges[1], internal_edges[2] * values[internal_edges[0]], len(nodes)
        ).astype(float)

    solution, residual = _solve_fixed_point(matvec, np.asarray(nodes["inflow"]))
    updated_nodes = {
        "node": nodes["node"],
        "inflow": residual,
        "value": np.asarray(nodes["value"]) + solution,
    }
    outflow = {
        "node": edges["target"],
        "inflow": weights * solution[sources],
        "value": np.zeros(len(edges)),
    }
    return pa.concat_tables(
        [pa.table(updated_nodes), pa.table(outflow).filter(~is_internal)]
    )


def _solve_fixed_point(
    matvec: Callable[[np.ndarray], np.ndarray], inflow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate on `x = inflow + matvec(x)` until it converges or stalls. Return `x` and the residual."""
    solution, residual = np.zeros_like(inflow), inflow
    while True:
        previous_norm = np.linalg.norm(residual)
        for _ in range(_MAX_FIXED_POINT_STEPS):
            solution = solution + residual
            residual = matvec(residual)
            if np.abs(residual).sum() <= TOLERANCE / 100 * np.abs(solution).sum():
                return solution, residual
        correction = _run_gmres_cycle(matvec, residual)
        solution = solution + correction
        residual = residual - correction + matvec(correction)
        if not np.linalg.norm(residual) < (1 - 1e-9) * previous_norm:
            return solution, residual


def _run_gmres_cycle(
    matvec: Callable[[np.ndarray], np.ndarray], residual: np.ndarray
) -> np.ndarray:
    """Run one GMRES cycle (Saad and Schultz, 1986). Unlike fixed-point iteration, it is not slowed by weak decay."""
    max_dim = max(min(len(residual), _MAX_DIRECTIONS, _BASIS_SIZE // len(residual)), 1)
    basis = np.zeros((max_dim + 1, len(residual)))
    hessenberg = np.zeros((max_dim + 1, max_dim))
    basis[0] = residual / np.linalg.norm(residual)
    for dim in range(1, max_dim + 1):
        vector = basis[dim - 1] - matvec(basis[dim - 1])
        # Run Gram-Schmidt twice to keep the basis orthogonal to machine precision.
        for _ in range(2):
            coefficients = basis[:dim] @ vector
            vector -= coefficients @ basis[:dim]
            hessenberg[:dim, dim - 1] += coefficients
        hessenberg[dim, dim - 1] = np.linalg.norm(vector)
        if hessenberg[dim, dim - 1] < TOLERANCE:
            break
        basis[dim] = vector / hessenberg[dim, dim - 1]
    rhs = np.linalg.norm(residual) * np.eye(dim + 1)[0]
    return (
        np.linalg.lstsq(hessenberg[: dim + 1, :dim], rhs, rcond=None)[0] @ basis[:dim]
    )
