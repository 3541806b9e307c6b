"""Per-image column expressions: validation, greyscale, scaling, z-scores, distances.

All of these are built-in Spark functions, so they run inside the JVM on each
row with no Python and no shuffle.  Checks (width, nulls, finiteness, flatness)
use native array functions, which are compiled; arithmetic over elements uses
higher-order functions.  Statistics are always *within one image*.

One rule is followed throughout: an input array and any value computed from it
(a sum, a mean, a derived array) is bound to a lambda variable before a lambda
uses it.  Catalyst inlines a column that is used once, so an array computed by
an earlier projection (a slice of decoded values, say) or a mean would otherwise
be recomputed for every element, turning a linear step quadratic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_WIDTH = 3072
PLANE = 1024
NUM_CLASSES = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda s, v: s + v)


def has_nulls(a: Column) -> Column:
    return F.size(F.array_compact(a)) < F.size(a)


def all_finite(a: Column) -> Column:
    """True when no element is null, NaN or infinite.

    Built from native array functions (no lambda): ``array_max`` ranks NaN
    above every number, so ``max < inf`` rules out NaN and +inf, ``min > -inf``
    rules out -inf, and ``array_compact`` drops nulls.
    """
    inf = F.lit(float("inf"))
    return (
        (F.size(F.array_compact(a)) == F.size(a))
        & ((F.size(a) == 0) | ((F.array_max(a) < inf) & (F.array_min(a) > -inf)))
    )


def valid_pixels(px: Column | str, width: int = IMAGE_WIDTH) -> Column:
    """Pixels present, exactly ``width`` values, none null and all finite."""
    px = _col(px)
    return F.coalesce(px.isNotNull() & (F.size(px) == width) & all_finite(px), F.lit(False))


def not_flat(a: Column | str) -> Column:
    """True when the values are not all equal (the test is exact, unlike sigma > 0)."""
    a = _col(a)
    return F.array_min(a) < F.array_max(a)


def norm_split(split: Column | str) -> Column:
    """'train' or 'test' after trimming and lower-casing, otherwise null."""
    s = F.lower(F.regexp_replace(_col(split), r"^\s+|\s+$", ""))
    return F.when(s.isin("train", "test"), s)


def valid_label(label: Column | str, num_classes: int = NUM_CLASSES) -> Column:
    label = _col(label)
    return F.coalesce(label.between(0, num_classes - 1), F.lit(False))


def greyscale(px: Column | str, plane: int = PLANE) -> Column:
    """Unweighted mean of the three channel-planar colour planes."""

    def planes(p: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(plane - 1)),
            lambda i: (F.get(p, i) + F.get(p, i + F.lit(plane)) + F.get(p, i + F.lit(2 * plane))) / 3.0,
        )

    return bind(_col(px), planes)


def normalize(px: Column | str, scale: float = 255.0) -> Column:
    """Divide every value by a constant, without clipping."""
    return F.transform(_col(px), lambda v: v / scale)


def center(a: Column | str) -> Column:
    """Subtract the array's own mean from every value."""

    def centred(a: Column) -> Column:
        return F.aggregate(
            a,
            F.lit(0.0),
            lambda s, v: s + v,
            lambda s: F.transform(a, lambda v: v - s / F.size(a)),
        )

    return bind(_col(a), centred)


def _z_scores(a: Column) -> Column:
    def with_sum(s: Column) -> Column:
        mean = s / F.size(a)
        return F.aggregate(
            a,
            F.lit(0.0),
            lambda q, v: q + (v - mean) * (v - mean),
            lambda q: F.transform(a, lambda v: (v - mean) / F.sqrt(q / F.size(a))),
        )

    return F.when(not_flat(a), F.aggregate(a, F.lit(0.0), lambda s, v: s + v, with_sum))


def standardize(a: Column | str) -> Column:
    """Z-score by the array's own mean and population standard deviation.

    Null when all values are equal: a flat array has no spread to divide by,
    and rounding can leave a tiny non-zero sigma, so equality is tested exactly.
    """
    return bind(_col(a), _z_scores)


def preprocess(px: Column | str, plane: int = PLANE) -> Column:
    """Greyscale, then z-score within the image: the classifier features.

    Dividing by 255 and centring first would cancel inside the z-score, so they
    are skipped; the result differs only in the last bits.
    """
    return bind(greyscale(px, plane), _z_scores)


def sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, v: s + v
    )


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    return F.sqrt(sq_distance(_col(a), _col(b)))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)


def argmin(a: Column) -> Column:
    """Zero-based index of the smallest value, the first one on ties."""
    return bind(a, lambda d: F.array_position(d, F.array_min(d)).cast("int") - 1)


def argmax(a: Column) -> Column:
    """Zero-based index of the largest value, the first one on ties."""
    return bind(a, lambda d: F.array_position(d, F.array_max(d)).cast("int") - 1)


def nearest(px: Column | str, centroids: Column | str) -> Column:
    """Index of the nearest centroid (Euclidean), the lowest index on ties."""
    px, centroids = _col(px), _col(centroids)
    return argmin(F.transform(centroids, lambda c: F.sqrt(sq_distance(px, c))))


def image_status(
    px: Column | str, label: Column | str, split: Column | str, width: int = IMAGE_WIDTH
) -> Column:
    """First problem found in an archived image, or 'ok'."""
    px, label = _col(px), _col(label)
    return (
        F.when(px.isNull(), "missing_pixels")
        .when(F.size(px) != width, "bad_width")
        .when(has_nulls(px), "null_pixel")
        .when(~all_finite(px), "non_finite")
        .when(~valid_label(label), "bad_label")
        .when(norm_split(split).isNull(), "bad_split")
        .when(~not_flat(px), "flat")
        .otherwise("ok")
    )
