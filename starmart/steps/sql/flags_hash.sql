SELECT * FROM $flag_members
