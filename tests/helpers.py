"""Small helpers for tests that write their own input files."""

from __future__ import annotations

import os


def write_files(folder: str, files: dict[str, str]) -> str:
    """Write ``{name: content}`` below ``folder`` (a new folder) and return the folder."""
    os.makedirs(folder, exist_ok=False)
    for name, content in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    return folder


def read_text_output(folder: str) -> list[str]:
    """Lines of all part files of a text output folder, in part-file order."""
    lines: list[str] = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    return lines
