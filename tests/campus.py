"""Synthetic campus datasets: a regular one with known aggregates and a minimal one for testing individual rules."""

from datetime import date, timedelta

from rollbook.model import (
    COURSES,
    DEPARTMENTS,
    ENROLLMENTS,
    INSTRUCTORS,
    STUDENTS,
    Table,
)

# Course and instructor numbers, keyed by department number.
COURSES_BY_DEPARTMENT = {1: [1, 3, 10], 2: [2, 5, 8], 3: [4, 11], 4: [6, 9], 5: [7, 12]}
INSTRUCTORS_BY_DEPARTMENT = {1: [1, 6], 2: [2, 7], 3: [3, 8], 4: [4], 5: [5]}
GRADES = ["A+", "A", "A-", "B+", "B", "B-", "C+", "C"]


def make_regular_campus() -> dict[Table, list[tuple]]:
    """Build a dataset with 5 departments, 12 courses, 8 instructors, 100 students and 300 enrollments."""
    return {
        DEPARTMENTS: [
            (f"D{number:02}", f"Department {number}")
            for number in COURSES_BY_DEPARTMENT
        ],
        COURSES: [
            (
                f"C{number:03}",
                f"Course {number}",
                4 if number in (2, 5) else 3,
                f"D{department:02}",
            )
            for department, numbers in COURSES_BY_DEPARTMENT.items()
            for number in numbers
        ],
        INSTRUCTORS: [
            (f"I{number:03}", f"Instructor {number}", f"D{department:02}")
            for department, numbers in INSTRUCTORS_BY_DEPARTMENT.items()
            for number in numbers
        ],
        STUDENTS: [
            student(f"S{number:03}", department=f"D{_get_home_department(number):02}")
            for number in range(1, 101)
        ],
        ENROLLMENTS: [_make_regular_enrollment(number) for number in range(1, 301)],
    }


def make_tiny_campus() -> dict[Table, list[tuple]]:
    """Build a dataset with one enrollment whose student, course and instructor are each in a different department."""
    return {
        DEPARTMENTS: [("D1", "First"), ("D2", "Second"), ("D3", "Third")],
        COURSES: [("C1", "Course", 3, "D2")],
        INSTRUCTORS: [("I1", "Instructor", "D3")],
        STUDENTS: [student("S1")],
        ENROLLMENTS: [make_enrollment("E1")],
    }


def student(
    key, *, name="Ash", dob=date(2005, 1, 1), email=None, department="D1"
) -> tuple:
    return (key, name, "Birch", "woman", dob, email, department)


def make_enrollment(
    key,
    student="S1",
    course="C1",
    instructor="I1",
    day=date(2026, 3, 2),
    semester="Spring",
    grade="A",
):
    return (key, student, course, instructor, day, semester, grade)


def _get_home_department(student_number: int) -> int:
    return (student_number - 1) % 5 + 1


def _make_regular_enrollment(number: int) -> tuple:
    student_number = (7 * number - 1) % 100 + 1
    courses = COURSES_BY_DEPARTMENT[_get_home_department(student_number)]
    instructors = INSTRUCTORS_BY_DEPARTMENT[_get_home_department(student_number)]
    enrollment_date = date(2026, 1, 10) + timedelta(days=(number - 1) % 160)
    return (
        f"E{number:04}",
        f"S{student_number:03}",
        f"C{courses[number // 5 % len(courses)]:03}",
        f"I{instructors[number % len(instructors)]:03}",
        enrollment_date,
        "Semester 1" if enrollment_date.month <= 5 else "Semester 2",
        GRADES[number % 8],
    )
