"""Standard normal quantile function, which Spark does not provide."""

import numpy as np

# Numerator and denominator coefficients, highest degree first, of Wichura's rational approximations
# (algorithm AS 241, Applied Statistics 37, 1988) for the central and intermediate tail regions.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        0.00077454501427834140764,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        0.0005475938084995344946,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)


def _evaluate_rational(coefficients: tuple, x: np.ndarray) -> np.ndarray:
    return np.polyval(coefficients[0], x) / np.polyval(coefficients[1], x)


def normal_quantile(probs: np.ndarray) -> np.ndarray:
    """Compute the inverse standard normal CDF for probabilities from 1e-10 to 1 - 1e-10."""
    offset = probs - 0.5
    z_scores = offset * _evaluate_rational(
        _CENTRAL_COEFFICIENTS, np.maximum(0.425**2 - offset * offset, 0)
    )
    is_tail = np.abs(offset) > 0.425
    tail_x = np.sqrt(-np.log(np.minimum(probs[is_tail], 1 - probs[is_tail])))
    z_scores[is_tail] = np.copysign(
        _evaluate_rational(_TAIL_COEFFICIENTS, tail_x - 1.6), offset[is_tail]
    )
    return z_scores
