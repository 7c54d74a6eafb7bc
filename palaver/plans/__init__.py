"""Named jobs over a folder of chat tables.

Each job takes ``(spark, root, **parameters)``, reads the tables it needs from
``root`` and returns the result DataFrame without running it. The modules
mirror ``palaver.operators``.
"""
