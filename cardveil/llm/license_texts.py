"""Public licences by the wordings that stand for them: whole short licences by paragraph, and the usual notices.

Words in square brackets name the licence. A text that changes them means another licence.
"""

_NO_WARRANTY_BSD = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. "
    "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or "
    "profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or "
    "tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the "
    "possibility of such damage."
)


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The notices of one licence of the GNU family."""
    return (
        f"This work is licensed under the [{name}, version {version}].",
        f"Licensed under the [{name} v{version}].",
        f"you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free Software Foundation, "
        f"either [version {version} of the License], or (at your option) any later version.",
    )


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    """The notices of one Creative Commons licence, version 4.0."""
    return (
        f"Licensed under [CC {short} 4.0].",
        f"This work is licensed under a Creative [Commons {long} 4.0] International License.",
    )


TEMPLATES = {
    "MIT": (
        "Released under the [MIT License].",
        "Licensed under the [MIT License].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
        "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or "
        "copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, "
        "arising from, out of or in connection with the software or the use or other dealings in the software.",
    ),
    "ISC": (
        "Licensed under the [ISC License].",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD": (
        "Licensed under the [BSD License].",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
        _NO_WARRANTY_BSD,
    ),
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0].",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
        "Licensed under the [Mozilla Public License, version 2.0].",
    ),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
}
