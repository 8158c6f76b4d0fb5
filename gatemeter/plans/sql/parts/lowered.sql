-- query_text in lower case. A dotted capital I keeps its dot, as Unicode has it.
lower(replace(query_text, chr(304), 'i' || chr(775)))
