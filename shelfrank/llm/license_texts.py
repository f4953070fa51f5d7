"""Reference phrases and templates for detecting common licences."""

# (label, phrase) pairs, matched as exact sequences of consecutive words.
LICENSE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs. A template is a licence name or one sentence of its standard notice.
LICENSE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("apache", "Licensed under the Apache License"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ),
    ("bsd", "BSD 2-Clause License"),
    ("bsd", "BSD 3-Clause License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "The MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("mpl", "Mozilla Public License"),
    ("reserved", "Copyright. All rights reserved."),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
