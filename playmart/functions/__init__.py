"""Column expressions shared by loads and reports. All of them run inside the JVM."""
