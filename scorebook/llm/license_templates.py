"""Common license statements, notices and whole license texts, by SPDX identifier where one exists."""

from __future__ import annotations

from importlib.resources import files

_STATEMENTS: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under the Creative Commons Zero v1.0 Universal license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
             "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
]

_GNU = ("This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} as published by the "
        "Free Software Foundation{then} either version {version} of the License, or (at your option) any later version.")
_GNU_VERSIONS = {"GPL": ("General Public License", ("1", "2", "3")), "AGPL": ("Affero General Public License", ("3",)),
                 "LGPL": ("Lesser General Public License", ("2.1", "3"))}

#: Parts of a Creative Commons license's identifier and name.
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _gnu_notices() -> list[tuple[str, str]]:
    out = [(f"{name}-{version if '.' in version else version + '.0'}-or-later", _GNU.format(work="program", mark=":", kind=kind, then=",", version=version))
           for name, (kind, versions) in _GNU_VERSIONS.items() for version in versions]
    out.append(("LGPL-2.0-or-later", _GNU.format(work="library", mark=";", kind="Library General Public License", then=";", version="2")))
    for name, kind in (("AGPL", "Affero General Public License"), ("LGPL", "Lesser General Public License")):
        out.append((name, _GNU.format(work="program", mark=":", kind=kind, then="|", version="").split("|")[0]))
        out.append((f"{name}-3.0", f"This work is licensed under the GNU {kind}, version 3."))
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    out = []
    for part, name in _CREATIVE_COMMONS.items():
        for version, area in _CREATIVE_COMMONS_VERSIONS.items():
            out.append((f"CC-{part}-{version}", f"licensed under a Creative Commons {name} {version} {area} License"))
            out.append((f"CC-{part}-{version}", f"licensed under the Creative Commons {name} {version} {area} License"))
        # The passage that opens the license text itself.
        out.append((f"CC-{part}-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
                                      f"Creative Commons {name} 4.0 International Public License"))
    return out


def _whole_texts() -> list[tuple[str, str]]:
    folder = files(__package__) / "license_texts"
    return sorted((text.name.removesuffix(".txt"), text.read_text(encoding="utf-8")) for text in folder.iterdir() if text.name.endswith(".txt"))


TEMPLATES: list[tuple[str, str]] = [*_STATEMENTS, *_gnu_notices(), *_creative_commons_notices(), *_whole_texts()]
