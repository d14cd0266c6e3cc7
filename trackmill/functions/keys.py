"""Surrogate keys for dimensions."""


def surrogate_key(*natural_key: str) -> str:
    """Hash the natural key to a deterministic bigint that is unaffected by reruns and row order.

    Hash collisions are rare but possible; jobs check for them before publishing a dimension.
    """
    return f"xxhash64({', '.join(natural_key)})"
