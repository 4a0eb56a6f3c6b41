"""Text templates for detecting the names, notices and grants of widely used licenses."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier where one exists.

    ``required`` holds the phrases, each at least three words long, that distinguish it from similar licenses.
    They must match verbatim. A template without a license only suppresses the matches nested inside it.
    """

    license: str | None
    form: str
    text: str
    required: tuple[str, ...] = ()


def make_verbatim_template(license: str | None, form: str, text: str) -> Template:
    """Create a template whose entire text must match verbatim."""
    return Template(license, form, text, (text,))


# The licenses for this template are parsed from the SPDX expression that follows the tag.
SPDX_TAG = make_verbatim_template(None, "tag", "SPDX-License-Identifier")

GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# The short name, full name and versions of each GNU software license.
GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
# Creative Commons term spellings, valid term combinations and license versions.
CC_TERMS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so"
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer."
)
BSD_BINARIES = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
# Passages in which one license's text references other licenses.
LICENSE_CROSS_REFERENCES = (
    "refer to the ordinary GNU General Public License, version 2, instead",
    "means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, "
    "the GNU Affero General Public License, Version 3.0",
    '"CC-BY-SA" means the Creative Commons Attribution-Share Alike 3.0 license',
    "contained in the site under CC-BY-SA on the same site",
)


def _build_gnu_templates() -> Iterator[Template]:
    for short_name, name, versions in GNU_LICENSES:
        for full_version in versions:
            spdx_id = f"{short_name}-{full_version}"
            version = full_version.removesuffix(".0")
            yield make_verbatim_template(spdx_id, "name", f"{name}, version {version}")
            yield make_verbatim_template(spdx_id, "name", f"{name} v{version}")
            yield make_verbatim_template(
                spdx_id,
                "name",
                f"{name} as published by the Free Software Foundation, version {version}",
            )
            header = GNU_HEADER.format(name=name, version=version)
            yield Template(
                spdx_id,
                "header",
                header,
                (f"of the {name}", f"either version {version}"),
            )
    for short_name, full_version in sorted(
        {(short_name, v) for short_name, _, versions in GNU_LICENSES for v in versions}
    ):
        for pattern in ("GNU {} version {}", "GNU {} v{}", "under the {}v{}"):
            text = pattern.format(short_name, full_version.removesuffix(".0"))
            yield make_verbatim_template(
                f"{short_name}-{full_version}", "short name", text
            )
    for version in ("1.1", "1.2", "1.3"):
        yield make_verbatim_template(
            f"GFDL-{version}",
            "name",
            f"GNU Free Documentation License, Version {version}",
        )


def _build_cc_templates() -> Iterator[Template]:
    """Yield the Creative Commons templates. Unversioned notices map to unversioned identifiers."""
    for terms, version in product(CC_LICENSES, ("", *CC_VERSIONS)):
        names = [
            "-".join(words) for words in product(*map(CC_TERMS.get, terms.split("-")))
        ]
        variants = [("link", f"creativecommons.org/licenses/{terms.lower()}/{version}")]
        if version or terms != "BY":
            variants.append(("short name", f"CC {terms} {version}"))
            variants += [
                ("name", f"Creative Commons {name} {version}") for name in names
            ]
        if version and terms != "BY":
            variants += [("name", f"{name} {version}") for name in names]
        for form, text in variants:
            yield make_verbatim_template(
                f"CC-{terms}-{version}".rstrip("-"), form, text.rstrip()
            )


TEMPLATES = (
    SPDX_TAG,
    make_verbatim_template("MIT", "name", "under the MIT License"),
    Template("MIT", "grant", MIT_GRANT, ("deal in the Software",)),
    Template(
        "MIT-0",
        "grant",
        f"{MIT_GRANT}. THE SOFTWARE IS PROVIDED",
        ("do so. THE SOFTWARE IS",),
    ),
    Template(
        "ISC",
        "grant",
        f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
        ("granted, provided that",),
    ),
    Template(
        "0BSD",
        "grant",
        f"{ISC_GRANT}. THE SOFTWARE IS PROVIDED",
        ("granted. THE SOFTWARE IS",),
    ),
    Template("BSD", "grant", BSD_GRANT),
    Template(
        "BSD-2-Clause",
        "grant",
        f"{BSD_GRANT} {BSD_BINARIES} THIS SOFTWARE IS",
        ("distribution. THIS SOFTWARE IS",),
    ),
    Template(
        "BSD-3-Clause",
        "grant",
        f"{BSD_GRANT} {BSD_BINARIES} {BSD_ENDORSEMENT}",
        ("endorse or promote",),
    ),
    Template(
        "BSD-4-Clause",
        "grant",
        f"{BSD_GRANT} {BSD_BINARIES} {BSD_ADVERTISING} {BSD_ENDORSEMENT}",
        ("All advertising materials", "endorse or promote"),
    ),
    make_verbatim_template(
        "Apache-1.1", "name", "Apache Software License, Version 1.1"
    ),
    make_verbatim_template("Apache-2.0", "name", "Apache License, Version 2.0"),
    make_verbatim_template("Apache-2.0", "short name", "Apache License 2.0"),
    make_verbatim_template("Apache-2.0", "link", "apache.org/licenses/LICENSE-2.0"),
    Template(
        "Apache-2.0",
        "disclaimer",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
        ("WARRANTIES OR CONDITIONS",),
    ),
    make_verbatim_template("MPL-1.1", "name", "Mozilla Public License Version 1.1"),
    make_verbatim_template("MPL-2.0", "name", "Mozilla Public License Version 2.0"),
    Template(
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License, v. 2.0",),
    ),
    make_verbatim_template("EPL-1.0", "name", "Eclipse Public License v1.0"),
    make_verbatim_template("EPL-2.0", "name", "Eclipse Public License 2.0"),
    make_verbatim_template("BSL-1.0", "name", "Boost Software License, Version 1.0"),
    Template(
        "Artistic-1.0",
        "preamble",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
        ("of artistic control",),
    ),
    Template(
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered",),
    ),
    *_build_gnu_templates(),
    make_verbatim_template("CC0-1.0", "name", "CC0 1.0 Universal"),
    make_verbatim_template(
        "CC0-1.0", "link", "creativecommons.org/publicdomain/zero/1.0"
    ),
    *_build_cc_templates(),
    make_verbatim_template("All-Rights-Reserved", "notice", "All rights reserved."),
    *(
        make_verbatim_template(None, "mention", text)
        for text in LICENSE_CROSS_REFERENCES
    ),
)
