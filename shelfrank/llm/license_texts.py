"""Reference phrases and templates for license detection."""

# Maps each license name (a sequence of lowercase words) to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Maps each label to standard one-line notices and distinctive sentences from the license text.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": ["Licensed CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["Licensed CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": [
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "mit": [
        "Released under MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
