"""Licence texts that the scan looks for: short notices in their usual wordings, and the fixed wording of longer ones."""

#: Names of each licence as notices write them.  A licence of several versions has its versions only.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": ["The Unlicense"],
    "EPL-1.0": ["EPL 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License Version 1.0"],
    "EPL-2.0": ["EPL 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License Version 2.0"],
    "EUPL-1.2": ["EUPL 1.2", "European Union Public Licence 1.2"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "Creative Commons Zero"],
    "GPL-2.0": ["GPL 2", "GPLv2", "GPL v2", "GPL version 2", "GNU General Public License version 2", "GNU General Public License v2", "GNU General Public License 2"],
    "GPL-3.0": ["GPL 3", "GPLv3", "GPL v3", "GPL version 3", "GNU General Public License version 3", "GNU General Public License v3", "GNU General Public License 3"],
    "LGPL-2.1": ["LGPL 2.1", "LGPLv2.1", "LGPL v2.1", "LGPL version 2.1", "GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["LGPL 3", "LGPLv3", "LGPL v3", "LGPL version 3", "GNU Lesser General Public License version 3", "GNU Lesser General Public License v3", "GNU Lesser General Public License 3"],
    "AGPL-3.0": ["AGPL 3", "AGPLv3", "AGPL v3", "AGPL version 3", "GNU Affero General Public License version 3", "GNU Affero General Public License v3", "GNU Affero General Public License 3"],
    "CC-BY-3.0": ["CC BY 3.0", "Creative Commons Attribution 3.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-3.0": ["CC BY-ND 3.0", "Creative Commons Attribution-NoDerivatives 3.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-3.0": ["CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial 3.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-3.0": ["CC BY-NC-SA 3.0", "Creative Commons Attribution-NonCommercial-ShareAlike 3.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-3.0": ["CC BY-NC-ND 3.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 3.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
}
#: What stands before a name; the verb before "under" may be any.
OPENINGS = ("under", "the", "under the", "under a", "under an", "terms of the", "license")
#: Names too short to mean a licence without its verb.
BARE = {"MIT": "MIT", "BSD": "BSD", "GPL-2.0": "GPLv2", "GPL-3.0": "GPLv3", "LGPL-3.0": "LGPLv3", "AGPL-3.0": "AGPLv3", "CC0-1.0": "CC0"}
VERBS = ("licensed", "released", "distributed", "available", "published")

#: Texts of twenty words or more: file headers, short licences, and a passage of each long one that every copy has.
TEXTS = {
    "MIT (permission notice)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:",
    "MIT-0 (full text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    'the Software, and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED "AS '
    'IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED',
    "Apache-2.0 (file header)": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
    "OF ANY KIND, either express or implied.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "GPL (file header)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "GPL-2.0 (file header)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
    "option) any later version.",
    "LGPL (file header)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "LGPL-2.1 (file header)": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
    "(at your option) any later version.",
    "AGPL (file header)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    "BSD-3-Clause (full text)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
    "its contributors may be used to endorse or promote products derived from this software without specific "
    "prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    "BSD-2-Clause (full text)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    "CONTRIBUTORS",
    "ISC (full text)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE',
    "0BSD (full text)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    'hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE",
    "Zlib (full text)": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
    "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
    "this software for any purpose, including commercial applications, and to alter it and redistribute it "
    "freely, subject to the following restrictions:",
    "BSL-1.0 (full text)": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
    "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
    "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "Unlicense (full text)": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
    "binary, for any purpose, commercial or non-commercial, and by any means.",
    "WTFPL (full text)": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and "
    "changing it is allowed as long as the name is changed.",
    "EPL (full text)": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT"). ANY USE, '
    "REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.",
    "CC-BY-4.0 (full text)": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    'conditions of this Creative Commons Attribution 4.0 International Public License ("Public License").',
    "CC-BY-SA-4.0 (full text)": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    'conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License ("Public '
    'License").',
    "CC-BY-ND-4.0 (full text)": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    'conditions of this Creative Commons Attribution-NoDerivatives 4.0 International Public License ("Public '
    'License").',
    "CC-BY-NC-4.0 (full text)": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    'conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License ("Public '
    'License").',
    "CC-BY-NC-SA-4.0 (full text)": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    "conditions of this Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License "
    '("Public License").',
    "CC-BY-NC-ND-4.0 (full text)": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    "conditions of this Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License "
    '("Public License").',
    "GPL-1.0 (full text)": "The license agreements of most software companies try to keep users at the mercy of those companies. By "
    "contrast, our General Public License is intended to guarantee your freedom to share and change free "
    "software--to make sure the software is free for all its users. The General Public License applies to the "
    "Free Software Foundation's software and to any other program whose authors commit to using it. You can use "
    "it for your programs, too.",
    "GPL-2.0 (full text)": "The licenses for most software are designed to take away your freedom to share and change it. By contrast, "
    "the GNU General Public License is intended to guarantee your freedom to share and change free software--to "
    "make sure the software is free for all its users. This General Public License applies to most of the Free "
    "Software Foundation's software and to any other program whose authors commit to using it. (Some other Free "
    "Software Foundation software is covered by the",
    "GPL-3.0 (full text)": "The GNU General Public License is a free, copyleft license for software and other kinds of works. The "
    "licenses for most software and other practical works are designed to take away your freedom to share and "
    "change the works. By contrast, the GNU General Public License is intended to guarantee your freedom to share "
    "and change all versions of a program--to make sure it remains free software for all its users. We, the Free "
    "Software Foundation, use the GNU General",
    "LGPL-2.0 (full text)": "This license, the Library General Public License, applies to some specially designated Free Software "
    "Foundation software, and to any other libraries whose authors decide to use it. You can use it for your "
    "libraries, too. When we speak of free software, we are referring to freedom, not price. Our General",
    "LGPL-2.1 (full text)": "This license, the Lesser General Public License, applies to some specially designated software "
    "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it. You "
    "can use it too, but we suggest you first think carefully about whether this license or the ordinary General "
    "Public License is",
    "LGPL-3.0 (full text)": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
    "the GNU General Public License, supplemented by the additional permissions listed below. 0. Additional "
    'Definitions. As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, '
    'and the "GNU GPL" refers to version 3 of the GNU General Public License. "The Library"',
    "MPL-1.1 (full text)": '"Commercial Use" means distribution or otherwise making the Covered Code available to a third party. 1.1. '
    '"Contributor" means each entity that creates or contributes to the creation of Modifications. 1.2. '
    '"Contributor Version" means the combination of the Original Code, prior Modifications used by a Contributor, '
    'and the Modifications made by that particular Contributor. 1.3. "Covered Code" means the Original Code',
    "MPL-2.0 (full text)": '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns '
    'Covered Software. 1.2. "Contributor Version" means the combination of the Contributions of others (if any) '
    "used by a Contributor and that particular Contributor's Contribution. 1.3. \"Contribution\" means Covered "
    'Software of a particular Contributor. 1.4. "Covered Software" means Source Code Form to which the initial',
    "Apache-2.0 (full text)": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections '
    '1 through 9 of this document. "Licensor" shall mean the copyright owner or entity authorized by the '
    'copyright owner that is granting the License. "Legal Entity" shall mean the union of the acting entity and '
    "all other entities that control, are controlled by, or are under common control with that entity. For the "
    'purposes of this definition, "control" means',
    "Artistic-1.0 (full text)": "The intent of this document is to state the conditions under which a Package may be copied, such that the "
    "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
    "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
    'fashion, plus the right to make reasonable modifications. Definitions: "Package" refers to',
    "CC0-1.0 (full text)": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
    'Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original '
    'work of authorship and/or a database (each, a "Work"). Certain owners wish to permanently relinquish those '
    "rights to a Work for the purpose of contributing to a commons of",
    "GFDL (full text)": 'The purpose of this License is to make a manual, textbook, or other functional and useful document "free" in '
    "the sense of freedom: to assure everyone the effective freedom to copy and redistribute it, with or without "
    "modifying it, either commercially or noncommercially. Secondarily, this License preserves for the author and "
    "publisher a way to get credit for their work, while not being considered responsible for modifications made "
    "by others. This License is a kind",
    "AGPL-3.0 (full text)": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
    "specifically designed to ensure cooperation with the community in the case of network server software.",
}


def _notices(license: str) -> list[str]:
    named = [f"{opening} {name}" for name in NAMES[license] for opening in OPENINGS]
    bare = [f"{verb} under {the}{BARE[license]}" for verb in VERBS for the in ("", "the ")] if license in BARE else []
    # "BSD" alone is no identifier, but the beginning of several.
    tag = [] if license == "BSD" else [f"SPDX-License-Identifier: {license}"]
    return [*named, *bare, *tag]


#: All wordings by licence.
NOTICES = {license: _notices(license) for license in NAMES} | {"All rights reserved": ["All rights reserved."]}
for _license, _text in TEXTS.items():
    NOTICES[_license] = [*NOTICES.get(_license, []), _text]
