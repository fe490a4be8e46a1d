"""Built-in catalog of license texts and notices, keyed by SPDX identifier.

Short licenses, and the standard headers and ``_full`` texts of long ones, are stored alongside this module.
One-line notices are generated from every combination of common phrasing and license name. To use the full
SPDX list, load its texts into a DataFrame and pass it to ``scan_licenses``.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.local import local_rows

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This code is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "a", "the terms of the")

LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": (),
}
GNU_FAMILIES = {
    "GPL": ("General Public License", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the catalog as a DataFrame with ``license_id`` and ``text`` columns."""
    return local_rows(
        spark,
        [*iter_short_license_texts(), *iter_long_license_texts(), *_iter_notices()],
        "license_id string, text string",
    )


def iter_short_license_texts() -> Iterator[tuple[str, str]]:
    """Yield each short license and standard header, with and without its common titles."""
    for name, text in _read_license_files():
        if not name.endswith("_full"):
            yield from _iter_title_variants(name, text)


def iter_long_license_texts() -> Iterator[tuple[str, str]]:
    """Yield the title variants of each long license, with and without the appendix after its terms."""
    for name, text in _read_license_files():
        if name.endswith("_full"):
            terms, end_marker, _ = text.partition(END_OF_TERMS)
            for body in dict.fromkeys([text, terms + end_marker, terms]):
                yield from _iter_title_variants(name.removesuffix("_full"), body)


def _read_license_files() -> Iterator[tuple[str, str]]:
    for file in sorted(
        resources.files(__package__).iterdir(), key=lambda file: file.name
    ):
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


def _iter_title_variants(name: str, text: str) -> Iterator[tuple[str, str]]:
    for title in (
        "",
        f"{name} License",
        f"The {name} License",
        f"The {name} License ({name})",
    ):
        yield name, f"{title}\n\n{text}"


def _iter_notices() -> Iterator[tuple[str, str]]:
    for license_id, names in _build_license_names().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, *names):
            suffixes = ("",) if "License" in name else ("", "License")
            for parts in product(
                NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, [name], suffixes
            ):
                yield license_id, " ".join(parts)


def _build_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(LICENSE_NAMES)
    for family, (title, versions) in GNU_FAMILIES.items():
        for version in versions:
            numbers = dict.fromkeys([version, version.removesuffix(".0")])
            prefixes = (f"GNU {title}, version ", f"GNU {title} v", f"{family}v")
            names[f"{family}-{version}-only"] = tuple(
                prefix + number for prefix in prefixes for number in numbers
            )
    for kind in CC_KINDS:
        terms = "-".join(CC_TERMS[term] for term in kind.split("-"))
        names[f"CC-{kind}-4.0"] = (f"Creative Commons {terms} 4.0 International",)
    return names
