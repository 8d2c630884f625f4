"""Wordings by which texts name their license: grants, file headers and short notices.

Of long licenses, the passages that open them are listed, about 100 words each.
"""

from __future__ import annotations

_GNU_PROGRAM = """This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_LIBRARY = _GNU_PROGRAM.replace("program", "library")
_GNU_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the
    {name} version {version} as published by the Free Software Foundation."""
_GNU_ONLY_OF = """This program is free software; you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation; version {version} of the License."""
_GNU_NAMES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = [("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_LONG = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""),
    ("BSD-2-Clause", _BSD_CONDITIONS + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", _BSD_CONDITIONS + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is
        furnished to do so, all subject to the following:"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions:"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and
        conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document. "Licensor" shall mean
        the copyright owner or entity authorized by the copyright owner that is granting the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at"""),
    ("MPL-2.0", """1.1. "Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns
        Covered Software. 1.2. "Contributor Version" means the combination of the Contributions of others (if any) used by a
        Contributor and that particular Contributor's Contribution."""),
    ("GPL-2.0", """The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU
        General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is
        free for all its users. This General Public License applies to most of the Free Software Foundation's software and to any
        other program whose authors commit to using it."""),
    ("GPL-3.0", """The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for
        most software and other practical works are designed to take away your freedom to share and change the works. By contrast,
        the GNU General Public License is intended to guarantee your freedom to share and change all versions of a program--to make
        sure it remains free software for all its users."""),
    ("AGPL-3.0", """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software."""),
    ("LGPL-2.1", """The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU
        General Public Licenses are intended to guarantee your freedom to share and change free software--to make sure the software
        is free for all its users. This license, the Lesser General Public License, applies to some specially designated software
        packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."""),
    ("LGPL-3.0", """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the
        GNU General Public License, supplemented by the additional permissions listed below."""),
    ("CC0-1.0", """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights
        (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship and/or
        a database (each, a "Work")."""),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
        this software to the public domain worldwide."""),
]

#: Names that follow "licensed under the" and the like.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "Creative Commons Zero"],
}
_VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu() -> list[tuple[str, str]]:
    found = []
    for short, version in _GNU_VERSIONS:
        license_id = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        forms = [_GNU_PROGRAM, _GNU_ONLY, _GNU_ONLY_OF] + [_GNU_LIBRARY] * (short == "LGPL")
        found += [(license_id, form.format(name=_GNU_NAMES[short], version=version)) for form in forms]
        names = [f"{name} {v}{version}" for name in (_GNU_NAMES[short], f"GNU {short}") for v in ("v", "version ")]
        found += [(license_id, text) for name in names for text in _short(name)]
    return found


def _short(name: str) -> list[str]:
    """Notices of a few words. Long names follow one more word, or they would match without the verb."""
    start = "is " if len(name.split()) > 5 else ""
    return [f"{start}{verb} under the {name}" for verb in _VERBS] + [f"under the terms of the {name}"]


def _creative_commons() -> list[tuple[str, str]]:
    found = [("CC0-1.0", f"{scheme}://creativecommons.org/publicdomain/zero/1.0") for scheme in ("http", "https")]
    for code, name in _CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            texts = [f"licensed under {article} Creative Commons {name} {version} {scope} License" for article in ("a", "the")]
            texts += [f"{verb} under {article}CC {code} {version}" for verb in _VERBS for article in ("", "a ", "the ")]
            texts += [f"{verb} under {article}CC-{code} {version} license" for verb in _VERBS for article in ("", "a ", "the ")]
            texts += [f"{scheme}://creativecommons.org/licenses/{code}/{version}" for scheme in ("http", "https")]
            found += [(f"CC-{code}-{version}", text) for text in texts]
    return found


#: License and wording; a license has many.
WORDINGS = [*_LONG, *_gnu(), *_creative_commons(), *((key, text) for key, names in _NAMES.items() for name in names for text in _short(name))]

#: Further identifiers that SPDX marks may name.
OTHER_LICENSES = """AFL-3.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-4-Clause CDDL-1.0 CDDL-1.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0
    EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 LGPL-2.0 LPPL-1.3c MIT-0 MPL-1.0 MPL-1.1 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1
    OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 Ruby Unicode-3.0 UPL-1.0 Vim W3C WTFPL X11 ZPL-2.1""".split()
