SELECT line_id, value AS sequence FROM fasta_lines WHERE NOT starts_with(value, '>')
