-- Source file and load time of every raw prescription row, newest first.
SELECT source_file, load_time FROM drug_data ORDER BY load_time DESC, source_file ASC
