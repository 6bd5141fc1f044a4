"""Licence notice templates by family, and negative examples for training the classifier."""

NO_LICENSE = "none"
UNKNOWN_LICENSE = "unknown"

# Names used to cite the licences in each family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "ISC": ("ISC License", "ISC"),
    "BSD": (
        "BSD License",
        "BSD 3-Clause",
        "BSD 2-Clause",
        "BSD-style license",
        "New BSD License",
    ),
    "Apache": ("Apache License, Version 2.0", "Apache 2.0", "Apache Software License"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL 2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL 2.0",
        "GPL 3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "AGPL 3.0", "AGPLv3"),
    "CC-BY": (
        "CC BY",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
}

# Excerpts from each licence's standard notice.
LICENSE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is in the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Copyright (c). All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited",
    ),
}

# Templates for citing a licence by name.
CITATION_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "Distributed under the terms of the {}",
    "Text is available under the {}; additional terms may apply",
    "Use of this source code is governed by the {}",
    "This Source Code Form is subject to the terms of the {}",
    "Copyright (c) the authors. All rights reserved. Published under the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version 3 or any later version",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Licences outside the families above, used to train the unknown class.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "zlib License",
    "license",
)

# Synthetic negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules",
    "The bar is licensed to sell wine to the general public",
    "He studied at MIT and published his work",
    "MIT",
    "The Apache helicopter was released from service",
    "The gnu lives in the reserved part of the park",
    "All tables are reserved, and human rights are on the program",
    "Version 2.0 of the software was released, and version 3 is available",
    "The House of Commons gave a creative answer in public",
    "Permission was granted free of charge",
    "Send me a copy of the file by mail and cc the authors",
    "The domain is subject to the following terms and conditions",
)

# Words that carry no licence signal as unigrams or in bigrams with each other.
STOP_WORDS = tuple(
    "a an and any are as be by for in is it of or that the this to with".split()
)
