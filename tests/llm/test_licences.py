"""Licence statements in their original wordings."""

from usagelens.llm import licences

GPL = (
    "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public"
    " License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any"
    " later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without"
    " even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License"
    " for more details.\n"
)
MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not"
    " distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.\n"
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated"
    ' documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the'
    " rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit"
    " persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice"
    " and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n"
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted,"
    " provided that the above\ncopyright notice and this permission notice appear in all copies.\n"
)
BSD_2 = (
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the"
    " following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list"
    " of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright"
    " notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided"
    " with the distribution.\n\n"
)
BSD_3 = BSD_2 + (
    "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products"
    " derived from\n   this software without specific prior written permission.\n"
)


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = {r["doc_id"]: r["licences"] for r in licences.scan_licences(rows).collect()}
    return [named.get(i) for i in range(len(texts))]


def test_notices_are_found_in_their_original_wording(spark):
    notices = {
        GPL.format(";", ";", 2): "GPL-2.0-or-later",
        GPL.format(":", ",", 3): "GPL-3.0-or-later",
        GPL.format(";", ";", 3): "GPL-3.0-or-later",
        GPL.format(",", ",", 2): "GPL-2.0-or-later",
        MPL: "MPL-2.0",
        MIT: "MIT",
        ISC: "ISC",
        BSD_2: "BSD-2-Clause",
        BSD_3: "BSD-3-Clause",
    }
    assert found(spark, notices) == [[name] for name in notices.values()]


def test_licences_are_found_in_comments_and_with_a_reference_to_a_file(spark):
    apache = (
        '\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with'
        " the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n"
    )
    header = ("Copyright 2020 Foo LLC\n" + apache).splitlines()
    readme = "This project is licensed under the {} - see the {} file for details"
    texts = {
        "\n".join(f"# {line}".rstrip() for line in header): "Apache-2.0",
        "\n".join(["/*", *(f" * {line}".rstrip() for line in header), " */"]): "Apache-2.0",
        "\n".join(f"// {line}".rstrip() for line in MPL.splitlines()): "MPL-2.0",
        readme.format("MIT License", "LICENSE"): "MIT",
        readme.format("MIT License", "[LICENSE.md](LICENSE.md)"): "MIT",
        readme.format("Apache License 2.0", "LICENSE"): "Apache-2.0",
    }
    assert found(spark, texts) == [[name] for name in texts.values()]


def test_further_licences_and_other_copyright_holders(spark):
    lesser = GPL.replace("This program is free", "This library is free", 1).replace("GNU General Public", "GNU Lesser General Public")
    affero = GPL.replace("GNU General Public", "GNU Affero General Public")
    texts = {
        BSD_3.replace("the copyright holder", "Foo Inc."): ["BSD-3-Clause"],
        BSD_3.replace("the copyright holder nor the names of its", "Example University nor the names of its"): ["BSD-3-Clause"],
        lesser.format(";", ";", 2.1): ["LGPL-2.1-or-later"],
        lesser.format(":", ",", 3): ["LGPL-3.0-or-later"],
        affero.format(":", ",", 3): ["AGPL-3.0-or-later"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy": ["Unlicense"],
        "// SPDX-License-Identifier: MIT\npragma once;": ["MIT"],
        "# Copyright 2020 Foo Inc.\n# SPDX-License-Identifier: GPL-2.0+\nimport os": ["GPL-2.0-or-later"],
        "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;": ["GPL-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": [],
        "This software is licensed under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Copyright 2020 Foo Inc. All rights reserved.": ["All-Rights-Reserved"],
    }
    assert found(spark, texts) == list(texts.values())
