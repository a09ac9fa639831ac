"""Built-in city-to-state rules of the regional restaurant export.

A rule set is an ordered list of ``(label, cities)`` pairs. A city gets the
label of the first rule whose list holds it exactly (case-sensitive,
untrimmed); every other value, null and the empty string included, gets the
default label.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

RuleSet = Sequence[tuple[str, Sequence[str]]]

DEFAULT_LABEL = "Unknown"

# The 29 ordered city-to-state rules of the export, kept exactly as the job has
# always applied them, oddities included: Siliguri appears twice, Tirupati and
# Meerut sit in a neighbouring state, Mohali and Panchkula map to Chandigarh, and
# three states recur in later rules.
BUILTIN_STATE_RULES: RuleSet = (
    ("Karnataka", ("Bangalore", "Mysore", "Mangalore", "Udupi")),
    ("Tamil Nadu", ("Chennai", "Coimbatore", "Madurai", "Trichy", "Salem", "Vellore", "Tirupati")),
    ("Telangana", ("Hyderabad", "Secunderabad")),
    ("Andhra Pradesh", ("Guntur", "Vijayawada")),
    ("Maharashtra", ("Mumbai", "Pune", "Nagpur", "Nashik", "Kolhapur", "Aurangabad")),
    ("Delhi", ("New Delhi", "Delhi")),
    ("Haryana", ("Gurgaon", "Faridabad")),
    ("Uttar Pradesh", ("Noida", "Ghaziabad", "Greater Noida", "Allahabad", "Kanpur", "Lucknow", "Varanasi", "Gorakhpur")),
    ("Rajasthan", ("Jaipur", "Jodhpur", "Udaipur", "Kota", "Ajmer")),
    ("West Bengal", ("Kolkata", "Howrah", "Siliguri", "Kharagpur")),
    ("Chandigarh", ("Chandigarh", "Mohali", "Panchkula")),
    ("Bihar", ("Patna", "Gaya")),
    ("Goa", ("Goa", "Panaji")),
    ("Madhya Pradesh", ("Bhopal", "Indore", "Gwalior", "Jabalpur")),
    ("Odisha", ("Bhubaneswar", "Cuttack")),
    ("Himachal Pradesh", ("Shimla", "Manali", "Dharamshala")),
    ("Sikkim", ("Gangtok",)),
    ("Jammu and Kashmir", ("Jammu", "Srinagar")),
    ("Punjab", ("Amritsar", "Jalandhar", "Ludhiana", "Patiala")),
    ("Assam", ("Guwahati",)),
    ("Puducherry", ("Puducherry",)),
    ("Kerala", ("Trivandrum", "Thrissur", "Palakkad", "Kochi", "Alappuzha")),
    ("Uttarakhand", ("Meerut", "Haridwar", "Rishikesh", "Dehradun", "Mussoorie", "Nainital")),
    ("Gujarat", ("Surat", "Ahmedabad", "Rajkot", "Gandhinagar", "Vadodara", "Junagadh", "Jamnagar")),
    ("Uttar Pradesh", ("Agra", "Mathura")),
    ("West Bengal", ("Darjeeling",)),
    ("Rajasthan", ("Pushkar", "Neemrana")),
    ("Chhattisgarh", ("Raipur",)),
    ("West Bengal", ("Siliguri",)),
)


def first_match(rules: RuleSet) -> dict[str, str]:
    """Resolve an ordered rule set to ``{value: label}``, earliest rule winning.

    Because every rule tests exact equality on the same column, first-match
    evaluation of the rules equals a lookup in this dictionary.
    """
    decided: dict[str, str] = {}
    for label, values in rules:
        if isinstance(values, str):
            raise TypeError(f"rule {label!r}: cities must be a sequence of strings, not a string")
        for value in values:
            if value is not None and value not in decided:
                decided[value] = label
    return decided


def rule_rows(rules: RuleSet, step: int = 1) -> list[tuple[int, str, str]]:
    """Flatten a rule set to ``(priority, city, state)`` rows, one per listed city.

    Priority is the rule's position (1-based) times ``step``, so the rows keep
    the first-match order when held in a table; repeated cities stay as
    separate rows, as in the code form.
    """
    rows: list[tuple[int, str, str]] = []
    for position, (label, values) in enumerate(rules, start=1):
        rows.extend((position * step, value, label) for value in values)
    return rows


def validate(rules: Iterable[tuple[str, Sequence[str]]]) -> None:
    """Reject rule sets that cannot be evaluated: null labels or non-list cities."""
    for label, values in rules:
        if label is None:
            raise ValueError("a rule label must not be null")
        if isinstance(values, str) or not isinstance(values, Sequence):
            raise TypeError(f"rule {label!r}: cities must be a sequence of strings")
