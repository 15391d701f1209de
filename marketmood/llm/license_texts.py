"""Licence notices and texts that the licence scan looks for, as ``(licence, text)``.

Notices that differ in a version only are kept so short that each of their shingles has to be found.
"""

GNU = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General
 Public License as published by the Free Software Foundation, either version {2} of the License, or (at your
 option) any later version."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
 permitted provided that the following conditions are met: Redistributions of source code must retain
 the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
 binary form must reproduce the above copyright notice, this list of conditions and the following
 disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_3 = BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may
 be used to endorse or promote products derived from this software without specific prior written permission."""

# Names after "under the"; the last words of a name hold its version.
NAMES = {
    "MIT": ("MIT License", "MIT/X11 License", "Expat License"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "MPL-1.1": ("Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License 1.0",),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 License"),
}
GNU_NAMES = {
    "GPL-2.0": ("General", "GPL", "2"), "GPL-3.0": ("General", "GPL", "3"), "LGPL-2.1": ("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General", "LGPL", "3"), "AGPL-3.0": ("Affero General", "AGPL", "3"),
}
CC_NAMES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _notices():
    for name, wordings in NAMES.items():
        yield name, f"SPDX-License-Identifier: {name}"
        for wording in wordings:
            yield from ((name, f"{start} {wording}") for start in ("under the", "under", "under the terms of the"))
    for name, (words, short, version) in GNU_NAMES.items():
        yield name, f"SPDX-License-Identifier: {name if '.' in version else short + '-' + version + '.0'}"
        for v in (f"version {version}", f"v{version}", version):
            yield name, f"GNU {words} Public License {v}"
        yield from ((name, f"{start} {short}{v}") for start in ("under the", "under", "under the GNU") for v in (f"v{version}", f" v{version}", f" {version}", f" version {version}"))
    for short, words in CC_NAMES.items():
        for version in ("4.0", "3.0", "2.5", "2.0"):
            name = f"CC-{short}-{version}"
            for text in (f"under CC {short} {version}", f"under a CC {short} {version}", f"under the CC {short} {version}", f"Creative Commons {words} {version}",
                         f"creativecommons.org/licenses/{short}/{version}", f"SPDX-License-Identifier: {name}"):
                yield name, text
    yield "CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"
    for version in ("1.2", "1.3"):
        yield from (("GFDL-" + version, text) for text in (f"GNU Free Documentation License Version {version}", f"SPDX-License-Identifier: GFDL-{version}"))
    yield "All-Rights-Reserved", "All rights reserved."


LICENSE_TEXTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *_notices(),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
     software and associated documentation files (the "Software"), to deal in the Software without
     restriction, including without limitation the rights to use, copy, modify, merge, publish,
     distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
     Software is furnished to do so, subject to the following conditions: The above copyright notice
     and this permission notice shall be included in all copies or substantial portions of the
     Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
     without fee is hereby granted, provided that the above copyright notice and this permission notice
     appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
     file except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
     writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
     WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", GNU.format("program", "", "3")),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    ("GPL-2.0", GNU.format("program", "", "2")),
    ("LGPL-2.0", GNU.format("library", "Library ", "2")),
    ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", GNU.format("library", "Lesser ", "3")),
    ("LGPL-3.0", GNU.format("program", "Lesser ", "3")),
    ("AGPL-3.0", GNU.format("program", "Affero ", "3")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
     the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License 2.0"""),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
     modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
     compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of
     the software and accompanying documentation covered by this license (the "Software") to use, reproduce,
     display, distribute, execute, and transmit the Software, and to prepare derivative works of the
     Software, and to permit third-parties to whom the Software is furnished to do so"""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial
     applications, and to alter it and redistribute it freely, subject to the following restrictions"""),
)

ORDINARY_GPL = "so that they refer to the ordinary GNU General Public License, version 2, instead of to this License."
USE_LESSER = "If this is what you want to do, use the GNU Lesser General Public License instead of this License."

# Passages by which whole licence texts are known, also without their closing notices, as ``(licence, passage, mentions)``.
# ``mentions`` are the passages of the same text that name another licence or a notice.
LICENSE_PASSAGES = (
    ("BSD-2-Clause", BSD_2, ("All rights reserved.",)),
    ("BSD-3-Clause", BSD_3, ("All rights reserved.",)),
    ("GPL-1.0", """The license agreements of most software companies try to keep users at the mercy of those companies. By
     contrast, our General Public License is intended to guarantee your freedom to share and change free software--to make
     sure the software is free for all its users.""", (GNU.format("program", "", "1"),)),
    ("GPL-2.0", """This General Public License applies to most of the Free Software Foundation's software and to any other
     program whose authors commit to using it. (Some other Free Software Foundation software is covered by the GNU Lesser
     General Public License instead.) You can apply it to your programs, too.""", (GNU.format("program", "", "2"), USE_LESSER)),
    ("GPL-3.0", """The licenses for most software and other practical works are designed to take away your freedom to share and
     change the works. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all
     versions of a program--to make sure it remains free software for all its users. We, the Free Software Foundation, use the GNU
     General Public License for most of our software""", (
        GNU.format("program", "", "3"), USE_LESSER, "13. Use with the GNU Affero General Public License. Notwithstanding",
        "under version 3 of the GNU Affero General Public License into a single combined work",
        "the special requirements of the GNU Affero General Public License, section 13")),
    ("AGPL-3.0", """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
     specifically designed to ensure cooperation with the community in the case of network server software. The licenses for
     most software and other practical works are designed to take away your freedom to share and change the works.""", (
        GNU.format("program", "Affero ", "3"), "Use with the GNU General Public License. Notwithstanding",
        "under version 3 of the GNU General Public License into a single combined work", "governed by version 3 of the GNU General Public License.")),
    ("LGPL-2.0", """This license, the Library General Public License, applies to some specially designated Free Software
     Foundation software, and to any other libraries whose authors decide to use it. You can use it for your libraries,
     too.""", (GNU.format("library", "Library ", "2"), ORDINARY_GPL)),
    ("LGPL-2.1", """This license, the Lesser General Public License, applies to some specially designated software
     packages--typically libraries--of the Free Software Foundation and other authors who decide to use it. You can use it too, but
     we suggest you first think carefully about whether this license or the ordinary General Public License is the better strategy
     to use in any particular case""", (GNU.format("library", "Lesser ", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999", ORDINARY_GPL)),
    ("LGPL-3.0", """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the
     GNU General Public License, supplemented by the additional permissions listed below.""", (
        """As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, and the "GNU GPL" refers to
         version 3 of the GNU General Public License.""",)),
    ("GFDL-1.2", """You may not copy, modify, sublicense, or distribute the Document except as expressly provided for under this
     License. Any other attempt to copy, modify, sublicense or distribute the Document is void, and will automatically terminate your
     rights under this License. However, parties who have received copies, or rights, from you under this License will not have
     their licenses terminated so long as such parties remain in full compliance.""", ()),
    ("GFDL-1.3", """"Massive Multiauthor Collaboration Site" (or "MMC Site") means any World Wide Web server that publishes copyrightable
     works and also provides prominent facilities for anybody to edit those works. A public wiki that anybody can edit is an
     example of such a server.""", ()),
    ("MPL-1.1", """"Contributor Version" means the combination of the Original Code, prior Modifications used by a Contributor, and the
     Modifications made by that particular Contributor. 1.3. "Covered Code" means the Original Code or Modifications or the
     combination of the Original Code and Modifications, in each case including portions thereof.""", ("All Rights Reserved.",)),
    ("MPL-2.0", """that the initial Contributor has attached the notice described in Exhibit B to the Covered Software; or (b) that the
     Covered Software was made available under the terms of version 1.1 or earlier of the License, but not also under the terms of a
     Secondary License.""", (
        """means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, the GNU Affero
         General Public License, Version 3.0, or any later versions of those licenses.""",)),
    ("Apache-2.0", """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through
     9 of this document. "Licensor" shall mean the copyright owner or entity authorized by the copyright owner that is granting the
     License.""", ()),
    ("Artistic-1.0", """The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright
     Holder maintains some semblance of artistic control over the development of the package, while giving the users of the package the
     right to use and distribute the Package in a more-or-less customary fashion""", ()),
    ("CC0-1.0", """Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a commons of
     creative, cultural and scientific works ("Commons") that the public can reliably and without fear of later claims of infringement
     build upon, modify, incorporate in other works, reuse and redistribute as freely as possible""", ()),
)
