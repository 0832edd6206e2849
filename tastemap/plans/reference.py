"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside the jobs module is one statement over the input tables
registered as views under their own names (``api_responses``, ``tracks``,
``audio_features``, ``listeners``, ``created_playlists``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out = {}
    for entry in resources.files("tastemap.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
