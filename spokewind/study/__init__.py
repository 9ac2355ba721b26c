"""Jobs that join station and weather data to analyse how weather affects bike usage."""
