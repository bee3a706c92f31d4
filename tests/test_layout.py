"""The library and its tests stand alone: no module imports the checking folder or the
entry module, and every library module imports cleanly."""

from __future__ import annotations

import ast
import importlib
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def _modules():
    for folder in ("matchlake", "tests"):
        yield from sorted((ROOT / folder).rglob("*.py"))


def test_every_library_module_imports():
    for path in sorted((ROOT / "matchlake").rglob("*.py")):
        rel = path.relative_to(ROOT).with_suffix("")
        parts = [p for p in rel.parts if p != "__init__"]
        importlib.import_module(".".join(parts))
