-- The first 100 lines of every scan log file.
SELECT log_file, line_no, line FROM scan_logs WHERE line_no < 100
