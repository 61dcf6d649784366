'(?:"(?:[^"]|"")*"|(?:[^",\n][^,\n]*)?)'
