FROM @machine_log_flags
