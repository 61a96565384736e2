"""License wording with markup, as public template collections write it.

``<<beginOptional>>`` to ``<<endOptional>>`` may be absent as a whole. ``<<var;0-9>>``
stands for any words, as many as the range allows. All other words are mandatory.
Punctuation and case do not count.

Short licences and notices stand here; each long licence is a file in ``license_texts``,
named for its label.
"""

from importlib import resources

BSD_OPENING = """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:
        <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution."""
BSD_DISCLAIMER = """
        THIS SOFTWARE IS PROVIDED BY <<var;1-20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
        NO EVENT SHALL <<var;1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
        DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
        STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
        SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licence label: its wording.
TEMPLATES = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;1-6>> software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:
        The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL <<var;2-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "isc-text": """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <<var;1-20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;1-20>> BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-2-text": BSD_OPENING + BSD_DISCLAIMER,
    "bsd-3-text": BSD_OPENING + """
        <<beginOptional>>3.<<endOptional>> <<beginOptional>>4.<<endOptional>> Neither the name of <<var;1-20>> nor the
        names of <<var;1-4>> contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""" + BSD_DISCLAIMER,
    "zlib-text": """
        This software is provided 'as-is', without any express or implied warranty. In no event will <<var;1-8>> be
        held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions:
        <<beginOptional>>1.<<endOptional>> The origin of this software must not be misrepresented; you must not claim
        that you wrote the original software. If you use this software in a product, an acknowledgment in the product
        documentation would be appreciated but is not required.
        <<beginOptional>>2.<<endOptional>> Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software.
        <<beginOptional>>3.<<endOptional>> This notice may not be removed or altered from any source
        <<beginOptional>>distribution<<endOptional>>""",
    "unlicense-text": """
        This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
        form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
        In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
        copyright interest in the software to the public domain. We make this dedication for the benefit of the public
        at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under copyright law.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
    "apache-2-notice": """
        Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use
        <<var;1-4>> except in compliance with the License<<endOptional>>""",
    "mit-notice": """
        <<beginOptional>>Released<<endOptional>> <<beginOptional>>licensed<<endOptional>>
        <<beginOptional>>distributed<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>>
        MIT License""",
    "cc-by-nc-notice": """
        Licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY-NC
        <<beginOptional>>SA<<endOptional>> <<beginOptional>>ND<<endOptional>> <<var;0-2>>""",
    "gpl-notice": """
        This program is free software<<beginOptional>>:<<endOptional>> you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software Foundation, either version
        <<var;1-4>> of the License, or (at your option) any later version.""",
}

# Phrases that put a text under a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licences that may also stand alone, as in a heading. They add their label only.
NAMES = {
    "mit license": "mit",
}


def all_templates() -> tuple[tuple[str, str], ...]:
    """Label and wording of every template."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    long = {f.name.removesuffix(".txt"): f.read_text() for f in files if f.name.endswith(".txt")}
    return tuple(sorted((TEMPLATES | long).items()))
