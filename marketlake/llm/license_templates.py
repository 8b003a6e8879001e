"""Licence notices and whole licence texts, by SPDX identifier."""

import re
from importlib.resources import files

_WARRANTY = ("This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
             "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
             "{name} for more details. You should have received a copy of the GNU {name} along with this {work}")
_ADDRESS = ("if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, "
            "MA 02110-1301 USA.")
_SITE = "If not, see <https://www.gnu.org/licenses/>."


def _gnu_headers(name: str, version: str) -> list[str]:
    """The file headers of a GNU licence. Those of all GNU licences are worded alike, so
    that only the name and the version tell them apart."""
    headers = []
    for work in ("program", "library") if "Lesser" in name or "Library" in name else ("program",):
        terms = (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the "
                 f"GNU {name} as published by the Free Software Foundation; ")
        later = f"{terms} either version {version} of the License, or (at your option) any later version."
        rest = _WARRANTY.format(work=work, name=name)
        headers += [f"{terms} version {version} of the License.", later,
                    f"{later} {rest}; {_ADDRESS}", f"{later} {rest}. {_SITE}"]
    return headers


_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = ("Licensed under the Apache License, Version 2.0 (the License); you may not use this "
           "file except in compliance with the License. You may obtain a copy of the License at")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction")
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

# Notices that stand in a file's header, or alone in a short licence file.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", f"""{_APACHE} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
     agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
     WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
     governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT),
    ("MIT", f"""{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute,
     sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
     so, subject to the following conditions: The above copyright notice and this permission notice shall be
     included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
     WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
     FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
     LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
     FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_3} {_BSD_DISCLAIMER}"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    *[(spdx, header) for spdx, name, version in [
        ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]
      for header in _gnu_headers(name, version)],
    ("MPL-2.0", _MPL),
    ("MPL-2.0", f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0, dedicated to the public domain."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

_AFFERO_PREAMBLE = """Preamble The GNU Affero General Public License is a free, copyleft license for software and
other kinds of works, specifically designed to ensure cooperation with the community in the case of network server
software. Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright
on the software, and (2) offer you this License which gives you legal permission to copy, distribute and/or modify
the software. A secondary benefit of defending all users' freedom is that improvements made in alternate versions of
the program, if they receive widespread use, become available for other developers to incorporate. However, in the
case of software used on network servers, this result may fail to come about. It requires the operator of a network
server to provide the source code of the modified version running there to the users of that server. """
_AFFERO_13 = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through some standard or
customary means of facilitating copying of software. """


def _affero(gpl: str) -> str:
    """The GNU Affero licence's wording for comparison, not its exact text: the GPL-3.0 with
    the parts in which the two differ exchanged."""
    text = " ".join(gpl.split()).replace("GNU General Public License", "GNU Affero General Public License")
    text = re.sub(r"Preamble .*?(?=The precise terms)", lambda _: _AFFERO_PREAMBLE, text)
    return re.sub(r"13\. Use with .*?(?=14\. Revised)", lambda _: _AFFERO_13, text)


# Whole licence files, by the name of the file that holds them.
LICENCE_TEXTS = [(spdx, files(__package__).joinpath("licence_texts", f"{spdx}.txt").read_text("utf-8")) for spdx in (
    "Apache-2.0", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")]
LICENCE_TEXTS.append(("AGPL-3.0", _affero(dict(LICENCE_TEXTS)["GPL-3.0"])))
