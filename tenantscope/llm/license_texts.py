"""Names, notices and texts of common licences, by SPDX identifier.

``GPL-3.0`` and the like stand for the version alone and with "or any later version".
A licence stated without its version is given by the name of its family, such as ``GPL``.
"""

from itertools import product

#: Licences without versions, and what they are called.
PLAIN_NAMES = {
    "0BSD": ["Zero-Clause BSD", "0-Clause BSD", "BSD Zero Clause License", "0BSD"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "four-clause BSD", "Original BSD"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License", "MIT (Expat) License"],
    "MIT-0": ["MIT No Attribution", "MIT-0", "MIT Zero License"],
    "NCSA": ["University of Illinois/NCSA Open Source License", "NCSA License", "NCSA Open Source License"],
    "PostgreSQL": ["PostgreSQL License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "X11": ["X11 License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}

#: Families of licences: their versions, full names and short names.
FAMILIES = {
    "AFL": (["1.1", "1.2", "2.0", "2.1", "3.0"], ["Academic Free License"], ["AFL"]),
    "AGPL": (["1.0", "3.0"], ["GNU Affero General Public License", "Affero General Public License"], ["AGPL", "GNU AGPL"]),
    "Apache": (["1.0", "1.1", "2.0"], ["Apache License", "Apache Software License", "Apache Public License"], ["Apache", "ASL"]),
    "Artistic": (["1.0", "2.0"], ["Artistic License", "Perl Artistic License"], ["Artistic"]),
    "BSL": (["1.0"], ["Boost Software License", "Boost License"], ["Boost", "BSL"]),
    "CC0": (["1.0"], ["Creative Commons Zero", "Creative Commons CC0", "CC0 Public Domain Dedication", "Creative Commons Zero License"], ["CC0", "CC Zero"]),
    "CDDL": (["1.0", "1.1"], ["Common Development and Distribution License"], ["CDDL"]),
    "CPL": (["1.0"], ["Common Public License"], ["CPL"]),
    "EPL": (["1.0", "2.0"], ["Eclipse Public License"], ["EPL"]),
    "EUPL": (["1.0", "1.1", "1.2"], ["European Union Public License"], ["EUPL"]),
    "GFDL": (["1.1", "1.2", "1.3"], ["GNU Free Documentation License"], ["GFDL", "GNU FDL"]),
    "GPL": (["1.0", "2.0", "3.0"], ["GNU General Public License", "General Public License", "GNU Public License"], ["GPL", "GNU GPL"]),
    "LGPL": (["2.0", "2.1", "3.0"], ["GNU Lesser General Public License", "Lesser General Public License",
                                     "GNU Library General Public License", "GNU Lesser Public License"], ["LGPL", "GNU LGPL"]),
    "MPL": (["1.0", "1.1", "2.0"], ["Mozilla Public License"], ["MPL"]),
    "MS-PL": ([], ["Microsoft Public License"], ["MS-PL"]),
    "MS-RL": ([], ["Microsoft Reciprocal License"], ["MS-RL"]),
    "ODC-By": (["1.0"], ["Open Data Commons Attribution License"], ["ODC-By"]),
    "ODbL": (["1.0"], ["Open Database License", "Open Data Commons Open Database License"], ["ODbL"]),
    "OFL": (["1.0", "1.1"], ["SIL Open Font License", "Open Font License"], ["OFL", "SIL OFL"]),
    "OSL": (["1.0", "2.0", "2.1", "3.0"], ["Open Software License"], ["OSL"]),
    "PDDL": (["1.0"], ["Open Data Commons Public Domain Dedication and License"], ["PDDL"]),
    "Python": (["2.0"], ["Python License", "Python Software Foundation License", "PSF License"], ["PSF", "Python"]),
}
#: The parts of Creative Commons licences, as they are written out.
CC_PARTS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
            "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"]}
CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
for _kind in CC_KINDS:
    _written = [" ".join(parts) for parts in product(*(CC_PARTS[part] for part in _kind.split("-")))]
    FAMILIES[f"CC-{_kind}"] = (CC_VERSIONS, [f"Creative Commons {name}" for name in _written] + [f"CC {name}" for name in _written],
                               [f"CC {_kind}", f"Creative Commons {_kind}"])
#: Short names that mean little else, so they need neither a version nor the word "License".
CLEAR = {"AGPL", "CC0", "CDDL", "EUPL", "GFDL", "GPL", "LGPL", "ODbL", *(f"CC-{kind}" for kind in CC_KINDS)}
#: A licence that stands for all of its versions.
UNVERSIONED = frozenset(FAMILIES) | {"BSD"}


def _license_names() -> dict[str, list[str]]:
    names = {license_id: list(called) for license_id, called in PLAIN_NAMES.items()}
    for family, (versions, full, short) in FAMILIES.items():
        both = [f"{a} {b}" for a in full for b in short]
        names[family] = full + both + [f"{name} License" for name in short] + (short if family in CLEAR else [])
        for version in versions:
            names[f"{family}-{version}"] = [
                form.format(name=name, n=n) for name in full + both + short for n in {version, version.removesuffix(".0")}
                for form in ("{name} {n}", "{name} v{n}", "{name} v {n}", "{name} version {n}", "{name} License {n}", "{name} License v{n}",
                             "{name} License version {n}", "{name}v{n}", "{name}{n}", "version {n} of the {name}", "v{n} of the {name}")]
    return names


#: What each licence is called where a text says that it is under it.
LICENSE_NAMES = _license_names()

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. {Redistributions in binary form must reproduce the above copyright notice},
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""
_BSD_ADS = """3. All advertising materials mentioning features or use of this software must display the {following
        acknowledgement}: This product includes software developed by"""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote
        products} derived from this software without specific prior written permission."""
_VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
_X11_START = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so"""

#: What projects and pages write to state their licence, the full text where it is short, and the start of longer ones.
#: Words in braces tell the licence from others: without them, together as they stand, the rest says nothing.
LICENSE_TEXTS = {
    "Apache-2.0": [
        "Licensed under the {Apache License}, {Version 2.0}.",
        """Licensed under the {Apache License}, {Version 2.0} (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ],
    "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}."],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License}, {version 3}.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General
        Public License} as published by the Free Software Foundation, either {version 3} of the License, or (at your option)
        any later version.""",
    ],
    "ISC": [
        "{License: ISC}",
        "{Licensed under ISC}",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and {this permission notice appear} in all copies.""",
    ],
    "MIT": [
        "Released under the {MIT License}.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and {this permission notice shall} be included in all copies or substantial portions of the
        Software.""",
    ],
    "BSD": ["{License: BSD}", "{Licensed under BSD}"],
    "0BSD": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        {granted. THE SOFTWARE IS PROVIDED} "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE""",
    ],
    "BSD-2-Clause": [_BSD_START],
    "BSD-3-Clause": [f"{_BSD_START} 3. {_BSD_NAMES}"],
    "BSD-4-Clause": [f"{_BSD_START} {_BSD_ADS} 4. {_BSD_NAMES}"],
    "BSL-1.0": [
        """{Boost Software License} - {Version 1.0} - August 17th, 2003 Permission is hereby granted, free of charge, to any
        person or organization obtaining a copy of the software and accompanying documentation covered by this license""",
        """Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
        and transmit the Software, and to prepare derivative works of the Software""",
    ],
    "CC0-1.0": [
        "Creative Commons Legal Code {CC0 1.0 Universal}",
        "To the extent possible under law, the author {has waived all copyright and related or neighboring rights} to this work.",
    ],
    "EPL-1.0": ["{Eclipse Public License - v 1.0} The accompanying program is provided under the terms of this Eclipse Public License"],
    "EPL-2.0": ["{Eclipse Public License - v 2.0} The accompanying program is provided under the terms of this Eclipse Public License"],
    "MIT-0": [f"{_X11_START}. {{The Software is provided}} \"as is\", without warranty of any kind"],
    "MPL-1.1": ["{Mozilla Public License Version 1.1} 1. Definitions."],
    "MPL-2.0": ["{Mozilla Public License Version 2.0} 1. Definitions"],
    "NCSA": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), {to deal with the Software} without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following disclaimers.""",
    ],
    "OFL-1.1": ["{SIL Open Font License Version 1.1} - 26 February 2007 PREAMBLE The goals of the Open Font License (OFL) are to stimulate"],
    "PostgreSQL": [
        """Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and
        without a written agreement is hereby granted, provided that the above copyright notice and {this paragraph and the
        following two paragraphs} appear in all copies.""",
    ],
    "Unlicense": [
        """This is free and unencumbered software {released into the public domain}. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    ],
    "WTFPL": ["{Do what the fuck you want to public license} Terms and conditions for copying, distribution and modification"],
    "X11": [
        f"""{_X11_START}, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software. {{Except as contained in this notice, the name}} of the X
        Consortium shall not be used in advertising or otherwise to promote the sale, use or other dealings in this Software""",
    ],
    "Zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
        for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
        purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. {The origin of this software must not be misrepresented}""",
    ],
}
LICENSE_TEXTS["MIT"] += ["{License: MIT}", "{Licensed under MIT}", "{Released under MIT}"]
LICENSE_TEXTS["Apache-2.0"].append("{Apache License Version 2.0, January 2004} Terms and conditions for use, reproduction, and distribution")
for _family, _version, _title in [
        ("GPL", "1", "GNU General Public License Version 1, February 1989"), ("GPL", "2", "GNU General Public License Version 2, June 1991"),
        ("GPL", "3", "GNU General Public License Version 3, 29 June 2007"), ("LGPL", "2", "GNU Library General Public License Version 2, June 1991"),
        ("LGPL", "2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
        ("LGPL", "3", "GNU Lesser General Public License Version 3, 29 June 2007"),
        ("AGPL", "3", "GNU Affero General Public License Version 3, 19 November 2007"),
        ("GFDL", "1.1", "GNU Free Documentation License Version 1.1, March 2000"),
        ("GFDL", "1.2", "GNU Free Documentation License Version 1.2, November 2002"),
        ("GFDL", "1.3", "GNU Free Documentation License Version 1.3, 3 November 2008")]:
    _texts = LICENSE_TEXTS.setdefault(f"{_family}-{_version if '.' in _version else _version + '.0'}", [])
    _texts.append(f"{{{_title}}} Copyright (C) Free Software Foundation, Inc. {_VERBATIM}")
    if _family in _GNU:
        _name = "GNU Library General Public License" if _title.startswith("GNU Library") else _GNU[_family]
        _texts += [f"under the terms of the {{{_name}}} as published by the Free Software Foundation; {{version {_version}}}",
                   f"""under the terms of the {{{_name}}} as published by the Free Software Foundation; either {{version {_version} of the
                   License}}, or (at your option) any later version."""]
for _kind in CC_KINDS:
    for _version in CC_VERSIONS[:-1]:
        _title = " ".join(CC_PARTS[_part][0 if _part != "ND" else 1] for _part in _kind.split("-"))
        LICENSE_TEXTS.setdefault(f"CC-{_kind}-{_version}", []).append(f"{{Creative Commons Legal Code {_title} {_version}}}")
