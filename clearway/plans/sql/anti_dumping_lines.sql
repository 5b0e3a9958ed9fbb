SELECT * FROM detail WHERE anti_dumping
